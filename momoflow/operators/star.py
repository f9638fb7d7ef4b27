"""Star schema: operator, date, zone and agent dimensions and the fact table.

Dimension keys are dense positive integers.  They are assigned without moving
all members to one task: members are spread over hash buckets, numbered within
each bucket, and each bucket gets an offset from the running total of bucket
sizes.  The offset table has one row per bucket, so its size is bounded by the
bucket count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from momoflow.operators.dedup import agent_registry_current
from momoflow.plans.analytics import month_name


#: Buckets in which keys are numbered. Keys depend on it, so it never follows a setting.
KEY_BUCKETS = 1024


def assign_keys(members: DataFrame, value: str, key: str, start: int = 1, buckets: int = KEY_BUCKETS) -> DataFrame:
    """Number the distinct values of ``members[value]`` ``start``, ``start``+1, ...

    Which number a value gets depends only on the set of values, so a
    recomputed task gives the same keys.
    """
    b = members.withColumn("_b", F.pmod(F.xxhash64(F.col(value)), F.lit(buckets)))
    numbered = b.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy(value)))
    sizes = b.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_b", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    return (
        numbered.join(F.broadcast(offsets), "_b")
        .withColumn(key, (F.col("_off") + F.col("_rn") + F.lit(start - 1)).cast("int"))
        .drop("_b", "_rn", "_off")
    )


def operator_members(clean: DataFrame) -> DataFrame:
    """Distinct non-null operator names, compared exactly."""
    return clean.select(F.col("operateur").alias("nom_operateur")).filter(
        F.col("nom_operateur").isNotNull()).distinct()


def dim_operateur(clean: DataFrame) -> DataFrame:
    """One key per operator name."""
    return assign_keys(operator_members(clean), "nom_operateur", "id_operateur").select(
        "id_operateur", "nom_operateur")


def date_key(ts: Column) -> Column:
    """``yyyyMMdd`` integer of a time's calendar date."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per calendar day present, with year, month and French month name."""
    days = clean.filter(F.col("date_heure").isNotNull()).select(F.to_date("date_heure").alias("d")).distinct()
    return days.select(
        date_key(F.col("d")).alias("id_date"), F.year("d").cast("int").alias("annee"),
        F.month("d").cast("int").alias("mois"), month_name(F.month("d")).alias("nom_mois"))


def zone_members(clean: DataFrame) -> DataFrame:
    """Distinct non-null values of the sender and recipient zones."""
    both = clean.select(F.explode(F.array("zone_expediteur", "zone_beneficiaire")).alias("nom_zone"))
    return both.filter(F.col("nom_zone").isNotNull()).distinct()


def with_region(zones: DataFrame, zone_ref: DataFrame) -> DataFrame:
    """Keyed zones with the region from the lookup (exact name match, else null)."""
    return zones.join(zone_ref.select("nom_zone", "region"), "nom_zone", "left").select(
        "id_zone", "nom_zone", "region")


def dim_zone(clean: DataFrame, zone_ref: DataFrame) -> DataFrame:
    """Zones used as sender or recipient, with their region."""
    return with_region(assign_keys(zone_members(clean), "nom_zone", "id_zone"), zone_ref)


def dim_agent(clean: DataFrame, agent_ref: DataFrame) -> DataFrame:
    """Agent codes used in clean rows (``SANS_AGENT`` included), with the
    agent's current registry row, or nulls when not registered."""
    codes = clean.select("id_agent").filter(F.col("id_agent").isNotNull()).distinct()
    keyed = assign_keys(codes, "id_agent", "id_agent_cle")
    current = agent_registry_current(agent_ref).select(
        "id_agent", "nom_point", F.col("zone").alias("zone_agent"), F.col("operateur").alias("operateur_agent"),
        "etat")
    return keyed.join(current, "id_agent", "left").select(
        "id_agent_cle", "id_agent", "nom_point", "zone_agent", "operateur_agent", "etat")


def fact_transactions(clean: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every clean row, repeats included, with natural values replaced by the
    dimension keys (null when the natural value is null).

    ``dims`` maps 'operateur', 'zone' and, where facts carry an agent key,
    'agent' to dimension tables.  Left joins keep every row; Spark broadcasts a
    dimension when its measured size is under the broadcast threshold and
    shuffles otherwise.
    """
    op = dims["operateur"].select(F.col("nom_operateur").alias("operateur"), "id_operateur")
    zexp = dims["zone"].select(F.col("nom_zone").alias("zone_expediteur"), F.col("id_zone").alias("id_zone_exp"))
    zben = dims["zone"].select(F.col("nom_zone").alias("zone_beneficiaire"),
                               F.col("id_zone").alias("id_zone_benef"))
    f = (
        clean.join(op, "operateur", "left")
        .join(zexp, "zone_expediteur", "left")
        .join(zben, "zone_beneficiaire", "left")
        .withColumn("id_date", date_key(F.col("date_heure")))
    )
    keys = ["id_operateur", "id_date", "id_zone_exp", "id_zone_benef"]
    if "agent" in dims:
        f = f.join(dims["agent"].select("id_agent", "id_agent_cle"), "id_agent", "left")
        keys.append("id_agent_cle")
    return f.select("id_transaction", *keys, "montant_fcfa", "frais_fcfa", "montant_net_fcfa", "statut")


def build_star(spark: SparkSession, clean: DataFrame, zone_ref: DataFrame, agent_ref: DataFrame,
               out_dir: str) -> dict[str, DataFrame]:
    """Rebuild the four dimensions and the fact together under ``out_dir`` and
    return the written tables, read back.  Keys of one run only match the fact
    of the same run, so the five tables are always written as a set.  The clean
    rows are read once per table, so pass a stored layer."""
    dims = {
        "operateur": dim_operateur(clean),
        "date": dim_date(clean),
        "zone": dim_zone(clean, zone_ref),
        "agent": dim_agent(clean, agent_ref),
    }
    written = {}
    for name, table in dims.items():
        path = f"{out_dir}/dim_{name}"
        table.write.mode("overwrite").parquet(path)
        written[name] = spark.read.parquet(path)
    fact_path = f"{out_dir}/faits_transactions"
    fact_transactions(clean, written).write.mode("overwrite").parquet(fact_path)
    written["fact"] = spark.read.parquet(fact_path)
    return written
