"""Physical plan checks: cleaning stays in the JVM, scans read only the
columns a report needs, and aggregations combine before the shuffle."""

from __future__ import annotations

from momoflow.plans import jobs
from momoflow.sources.tables import clean_transactions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_python(spark, sf001):
    plan = _plan(clean_transactions(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_report_prunes_columns_and_combines_before_shuffle(spark, sf001):
    df = jobs.operator_market_share(spark, sf001)
    text = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "libelle" not in read_schema and "canal" not in read_schema
    assert text.count("HashAggregate") >= 2
