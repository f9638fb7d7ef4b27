"""Jobs over a data folder: each function takes a SparkSession and the folder
holding the input tables (``txn_raw``, ``zone_ref``, ``agent_ref``,
``txn_loaded``, ``csv_lines``) and returns the job's result as a DataFrame.

Jobs that write (layers, dimensions, warehouse) write under a fresh folder in
the session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from momoflow.operators import approx, dedup, failures, files, forecast, graph, history, outlets, quality, segments, star, text
from momoflow.plans import analytics as A
from momoflow.plans import star_runs, statuses
from momoflow.plans import warehouse as W
from momoflow.plans.gated_load import gated_load
from momoflow.plans.replay import replay_history
from momoflow.session import stored, work_dir
from momoflow.sources import layers
from momoflow.sources.tables import clean_transactions, raw_transactions, read_table

log = logging.getLogger(__name__)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_transactions(spark, data_dir)


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_ref")


def _agents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_ref")


def _loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_loaded")


# -- core reports -----------------------------------------------------------------

def operator_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.operator_market_share(_clean(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_trends(_clean(spark, data_dir))


def monthly_trends_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_trends_by_year(_clean(spark, data_dir))


def operator_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.operator_failure_rates(_clean(spark, data_dir))


def top_sender_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_sender_zones(_clean(spark, data_dir), _zones(spark, data_dir))


def monthly_operator_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_operator_ranking(_clean(spark, data_dir))


def operator_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.operator_success_rates(_clean(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.headline_kpis(_clean(spark, data_dir), _zones(spark, data_dir))


# -- breakdowns -----------------------------------------------------------------------

def agent_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.agent_failure_rates(_clean(spark, data_dir))


def amount_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.amount_size_bands(_clean(spark, data_dir))


def channel_operation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.channel_operation_mix(_clean(spark, data_dir))


def failure_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.failure_rate_by_hour(_clean(spark, data_dir))


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hourly_activity_profile(_clean(spark, data_dir))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.weekend_vs_weekday(_clean(spark, data_dir))


def fee_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fee_rate_summary(_clean(spark, data_dir))


def fee_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fee_anomalies(_clean(spark, data_dir))


def inter_city_share_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.inter_city_share_by_operator(_clean(spark, data_dir))


def top_agents_per_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_agents_per_operator(_clean(spark, data_dir))


def operator_month_status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.operator_month_status_cube(_clean(spark, data_dir))


def daily_operator_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_operator_volume(_clean(spark, data_dir))


def rolling_7day_operator_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rolling_7day_operator_volume(_clean(spark, data_dir))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.month_over_month_growth(_clean(spark, data_dir))


def cumulative_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.cumulative_monthly_volume(_clean(spark, data_dir))


def inter_city_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.inter_city_flow_matrix(_clean(spark, data_dir))


def operator_zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.operator_zone_share(_clean(spark, data_dir))


def region_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.region_volume_rollup(_clean(spark, data_dir), _zones(spark, data_dir))


def zone_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.zone_monthly_ranking(_clean(spark, data_dir))


def zone_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.zone_lookup_coverage(_clean(spark, data_dir), _zones(spark, data_dir))


def unregistered_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.unregistered_agents(_clean(spark, data_dir), _agents(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.late_arrivals(_clean(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.zone_flow_rank(_clean(spark, data_dir))


# -- files, repeats and versions ----------------------------------------------------

def file_arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.file_arrival_summary(raw_transactions(spark, data_dir))


def late_row_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.late_row_monitor(raw_transactions(spark, data_dir))


def exact_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.exact_duplicate_lines(raw_transactions(spark, data_dir))


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.duplicate_transaction_ids(raw_transactions(spark, data_dir))


def latest_status_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    table = work_dir(spark, "statuses")
    statuses.upsert_statuses(_clean(spark, data_dir), table, run=1)
    return statuses.read_statuses(spark, table)


def agent_registry_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.agent_registry_current(_agents(spark, data_dir))


def warehouse_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.warehouse_current_rows(_loaded(spark, data_dir))


def spelling_variants_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.spelling_variants_report(_clean(spark, data_dir))


# -- audit and quality ----------------------------------------------------------------

def dataset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dataset_audit(raw_transactions(spark, data_dir))


def approx_dataset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_dataset_audit(raw_transactions(spark, data_dir))


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_checks(_clean(spark, data_dir))


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table, written next to a clean layer and read back."""
    out = work_dir(spark, "clean")
    result = layers.write_clean_layer(raw_transactions(spark, data_dir), out)
    return spark.read.parquet(result.quarantine_path)


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run report, also written as one indented JSON object."""
    report = quality.run_report(raw_transactions(spark, data_dir))
    return layers.write_report(report, work_dir(spark, "report") + "/rapport_quotidien.json")


# -- sketches and samples ----------------------------------------------------------------

def approx_distinct_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_agents(_clean(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles(_clean(spark, data_dir))


def heavy_hitter_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitter_agents(_clean(spark, data_dir))


def amount_outliers_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.amount_outliers_by_operator(_clean(spark, data_dir))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.stratified_audit_sample(raw_transactions(spark, data_dir))


# -- layers, star schema and warehouse -------------------------------------------------

def raw_layer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "raw") + "/transactions_raw"
    n = layers.write_raw_layer(raw_transactions(spark, data_dir), out)
    log.info("raw layer: %d rows written to %s", n, out)
    return spark.read.parquet(out)


def clean_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "clean")
    result = layers.write_clean_layer(raw_transactions(spark, data_dir), out)
    log.info("clean layer: %d rows, %d columns", result.clean_rows, result.clean_columns)
    return spark.read.parquet(result.clean_path)


def partitioned_clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "clean_partitioned")
    layers.write_partitioned_clean(_clean(spark, data_dir), out)
    return spark.read.parquet(out)


def dim_operateur_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(star.dim_operateur(_clean(spark, data_dir)), "dim_operateur")


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(star.dim_date(_clean(spark, data_dir)), "dim_date")


def dim_zone_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(star.dim_zone(_clean(spark, data_dir), _zones(spark, data_dir)), "dim_zone")


def dim_agent_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(star.dim_agent(_clean(spark, data_dir), _agents(spark, data_dir)), "dim_agent")


def fact_transactions_build(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = stored(_clean(spark, data_dir), "clean")
    tables = star.build_star(spark, clean, _zones(spark, data_dir), _agents(spark, data_dir), work_dir(spark, "star"))
    return tables["fact"]


def _refreshed_star(spark: SparkSession, data_dir: str) -> str:
    """A star of the rows already loaded, to which the run's clean rows are added as run 2."""
    star_dir = work_dir(spark, "star")
    star_runs.add_run(spark, _loaded(spark, data_dir), _zones(spark, data_dir), star_dir, run=1)
    clean = stored(_clean(spark, data_dir), "clean")
    star_runs.add_run(spark, clean, _zones(spark, data_dir), star_dir, run=2)
    return star_dir


def star_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_runs.refreshed_members(spark, _refreshed_star(spark, data_dir), run=2)


def star_reporting_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_runs.star_reports(spark, _refreshed_star(spark, data_dir))


def conformed_clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(text.conformed_rows(_clean(spark, data_dir)), "clean_conformed")


def agent_registration_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.agent_registration_in_force(_clean(spark, data_dir), _agents(spark, data_dir))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.month_close_restatement(_clean(spark, data_dir))


def warehouse_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_history(spark, raw_transactions(spark, data_dir), work_dir(spark, "replay"))


def warehouse_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    target = W.seed_warehouse(_loaded(spark, data_dir), work_dir(spark, "warehouse") + "/transactions")
    W.append_load(spark, _clean(spark, data_dir), target)
    return W.read_warehouse(spark, target)


def warehouse_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    target = W.seed_warehouse(_loaded(spark, data_dir), work_dir(spark, "warehouse") + "/transactions")
    W.merge_load(spark, _clean(spark, data_dir), target)
    return W.read_warehouse(spark, target)


def quality_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "gated")
    return gated_load(spark, raw_transactions(spark, data_dir), root + "/warehouse/transactions", root + "/retenus")


def reload_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.reload_overlap(_clean(spark, data_dir), _loaded(spark, data_dir))


def csv_header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    from momoflow.sources import csv as csvsrc

    return csvsrc.header_report(read_table(spark, data_dir, "csv_lines"))


def csv_extract_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    from momoflow.sources import csv as csvsrc

    out = work_dir(spark, "extract")
    result = csvsrc.extract_to_raw(read_table(spark, data_dir, "csv_lines"), out + "/transactions_raw")
    log.info("extract: %d rows read", result.rows)
    return spark.read.parquet(result.raw_path)


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    from momoflow.plans.pipeline import run_daily_batch

    root = work_dir(spark, "daily")
    target = W.seed_warehouse(_loaded(spark, data_dir), root + "/warehouse/transactions")
    return run_daily_batch(spark, read_table(spark, data_dir, "csv_lines"), root, target)


# -- transaction history ------------------------------------------------------------------

def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.failure_hotspots(read_table(spark, data_dir, "txn_history"))


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.pending_failure_risk(read_table(spark, data_dir, "txn_history"))


def agent_float_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlets.agent_float_needs(read_table(spark, data_dir, "txn_history"))


def agent_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.agent_activity_clusters(read_table(spark, data_dir, "txn_history"))


def monthly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.monthly_volume_forecast(_clean(spark, data_dir))
