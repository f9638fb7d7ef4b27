"""The stored star schema: each run adds its new members and its facts.

Every table is a folder with one sub-folder per run (``chargement=<n>``).  A run
reads the members of earlier runs, numbers the new ones above the largest key in
use and writes only its own sub-folders, so existing keys never change.  A run
that stopped is repeated under the same number and replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from momoflow.operators import star
from momoflow.plans import analytics as A

TABLES = {
    "dim_operateur": "id_operateur int, nom_operateur string, chargement int",
    "dim_date": "id_date int, annee int, mois int, nom_mois string, chargement int",
    "dim_zone": "id_zone int, nom_zone string, region string, chargement int",
    "faits_transactions": (
        "id_transaction string, id_operateur int, id_date int, id_zone_exp int, id_zone_benef int, "
        "montant_fcfa bigint, frais_fcfa bigint, montant_net_fcfa bigint, statut string, chargement int"),
}


def _folder(spark: SparkSession, path: str):
    """File system and Hadoop path of a folder, created when absent."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(folder)
    return fs, folder


def stored_table(spark: SparkSession, star_dir: str, name: str) -> DataFrame:
    """A table of the star with all its runs; empty before the first run."""
    _folder(spark, f"{star_dir}/{name}")
    return spark.read.schema(TABLES[name]).parquet(f"{star_dir}/{name}")


def _numbered(members: DataFrame, known: DataFrame, name: str, key: str) -> DataFrame:
    """Members that ``known`` lacks, with keys above the largest one in use."""
    largest = known.agg(F.max(key)).first()[0] or 0
    return star.assign_keys(members.join(known.select(name), name, "left_anti"), name, key, start=largest + 1)


def add_run(spark: SparkSession, rows: DataFrame, zone_ref: DataFrame, star_dir: str, run: int) -> None:
    """Add clean rows to the star at ``star_dir`` as run number ``run``.

    ``rows`` is read once per table, so pass a stored layer.  Only the newest run
    can be repeated, because later ones build on its keys.
    """
    fs, facts = _folder(spark, f"{star_dir}/faits_transactions")
    runs = [entry.getPath().getName().partition("chargement=")[2] for entry in fs.listStatus(facts)]
    if any(int(number) > run for number in runs if number):
        raise ValueError(f"run {run} cannot be repeated: the star holds a later one")

    def earlier(name: str) -> DataFrame:
        return stored_table(spark, star_dir, name).filter(F.col("chargement") < run)

    def write(name: str, table: DataFrame) -> None:
        table.write.mode("overwrite").parquet(f"{star_dir}/{name}/chargement={run}")

    write("dim_operateur", _numbered(
        star.operator_members(rows), earlier("dim_operateur"), "nom_operateur", "id_operateur"))
    write("dim_date", star.dim_date(rows).join(earlier("dim_date").select("id_date"), "id_date", "left_anti"))
    write("dim_zone", star.with_region(
        _numbered(star.zone_members(rows), earlier("dim_zone"), "nom_zone", "id_zone"), zone_ref))
    dims = {name: stored_table(spark, star_dir, f"dim_{name}") for name in ("operateur", "zone")}
    write("faits_transactions", star.fact_transactions(rows, dims))


def refreshed_members(spark: SparkSession, star_dir: str, run: int) -> DataFrame:
    """Every dimension member with its key, and whether run ``run`` brought it."""
    day = F.date_format(F.to_date(F.col("id_date").cast("string"), "yyyyMMdd"), "yyyy-MM-dd")
    parts = [
        stored_table(spark, star_dir, f"dim_{name}").select(
            F.lit(name).alias("dimension"), value.alias("valeur"), F.col(key).alias("cle"),
            (F.col("chargement") == run).alias("nouveau"))
        for name, value, key in (("operateur", F.col("nom_operateur"), "id_operateur"), ("date", day, "id_date"),
                                 ("zone", F.col("nom_zone"), "id_zone"))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


REPORT_COLUMNS = {
    "requete": "int", "nom_operateur": "string", "mois": "int", "nom_mois": "string", "nom_zone": "string",
    "region": "string", "nb_transactions": "bigint", "volume_fcfa": "bigint", "part_pct": "double",
    "montant_moyen": "bigint", "nb_succes": "bigint", "nb_echecs": "bigint", "nb_en_attente": "bigint",
    "taux_echec_pct": "double", "rang_mensuel": "int",
}


def star_reports(spark: SparkSession, star_dir: str) -> DataFrame:
    """The five core reports over the stored facts, numbered by ``requete``:
    1 market share, 2 monthly trends, 3 failure rates, 4 top sender zones,
    5 monthly ranking.  Columns that a report lacks are null.

    Facts meet the dimensions by inner joins, so a fact without the key that a
    report needs is left out of that report.
    """
    facts = stored_table(spark, star_dir, "faits_transactions")
    zone = stored_table(spark, star_dir, "dim_zone")
    operators = stored_table(spark, star_dir, "dim_operateur").select(
        "id_operateur", F.col("nom_operateur").alias("operateur"))
    months = stored_table(spark, star_dir, "dim_date").select(
        "id_date", F.make_date("annee", "mois", F.lit(1)).alias("date_heure"))
    senders = zone.select(F.col("id_zone").alias("id_zone_exp"), F.col("nom_zone").alias("zone_expediteur"))
    by_operator = facts.join(operators, "id_operateur")
    reports = [
        A.operator_market_share(by_operator).withColumnsRenamed(
            {"volume_total_fcfa": "volume_fcfa", "part_marche_pct": "part_pct"}),
        A.monthly_trends(facts.join(months, "id_date")),
        A.operator_failure_rates(by_operator).withColumnRenamed("total_transactions", "nb_transactions"),
        A.top_sender_zones(facts.join(senders, "id_zone_exp"), zone).withColumnRenamed("part_volume_pct", "part_pct"),
        A.monthly_operator_ranking(by_operator.join(months, "id_date")),
    ]
    same_columns = [
        report.withColumn("requete", F.lit(number)).select(*[
            (F.col(name) if name in (*report.columns, "requete") else F.lit(None)).cast(kind).alias(name)
            for name, kind in REPORT_COLUMNS.items()])
        for number, report in enumerate(reports, 1)
    ]
    result = same_columns[0]
    for report in same_columns[1:]:
        result = result.unionByName(report)
    return result
