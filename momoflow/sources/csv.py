"""Landed CSV files: header checks and extraction into the raw text layer.

Operators land comma-separated UTF-8 files whose header names the columns, in
any order, sometimes with extra columns or without a required one.  Spark's CSV
reader binds fields by position using one schema for all files, so files are
read as records instead: (file, line number, text), a line break inside quotes
being part of the record.  Spark's CSV parser splits each record into fields, and
every field is bound by the name that its file's header (line 1) gives its place.
The per-file header table has one row per file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from momoflow import schema as S
from momoflow.session import stored

#: Quotes are doubled inside quoted fields, and values keep their white space and line breaks.
CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true"}
#: Added as a last field before a record is split, to tell how many it had.
END = "\u0003"


def landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Records of the landed files under ``path``: fichier (file name), num_ligne
    (number of the record's first line) and ligne.  Each file is read whole by one
    task, so files are expected to be of ordinary size."""
    files = spark.read.text(path, wholetext=True).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("fichier"), "value")
    lines = files.select(F.url_decode("fichier").alias("fichier"), F.posexplode(F.split(F.regexp_replace("value", "\n\\z", ""), "\n")))
    return whole_records(lines.select("fichier", (F.col("pos") + 1).cast("int").alias("num_ligne"), F.col("col").alias("ligne")))


def whole_records(lines: DataFrame) -> DataFrame:
    """``lines`` (fichier, num_ligne, ligne) with those joined that a quoted field spans.

    A record ends at a line break with an even number of quotes before it.  Only files in
    which a line has an odd number are put in order.
    """
    odd = (F.length("ligne") - F.length(F.replace("ligne", F.lit('"')))) % 2
    broken = lines.where(odd == 1).select("fichier").distinct()
    before = Window.partitionBy("fichier").orderBy("num_ligne").rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.partitionBy("fichier").orderBy("num_ligne").rowsBetween(Window.unboundedPreceding, 0)
    starts = F.coalesce(F.sum("_odd").over(before) % 2 == 0, F.lit(True))
    numbered = lines.join(broken, "fichier", "left_semi").withColumn("_odd", odd).withColumn("_starts", starts)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("num_ligne", "ligne"))), lambda x: x["ligne"]), "\n")
    joined = numbered.withColumn("_record", F.max(F.when(F.col("_starts"), F.col("num_ligne"))).over(up_to)).groupBy(
        "fichier", "_record").agg(text.alias("ligne")).select("fichier", F.col("_record").alias("num_ligne"), "ligne")
    records = lines.join(broken, "fichier", "left_anti").select("fichier", "num_ligne", "ligne").unionAll(joined)
    return records.withColumn("ligne", F.regexp_replace("ligne", "\r\\z", ""))


def with_fields(lines: DataFrame) -> DataFrame:
    """``lines`` with ``_f``, the field values (an empty field is null), and ``_n``, their number.

    Where a record has more fields than any header, ``_n`` is one more than the widest header has.
    """
    width = lines.where("num_ligne = 1").agg(F.max(F.size(F.split("ligne", ",", -1)))).first()[0] or 1
    names = [f"c{i}" for i in range(width + 1)]
    fields = F.from_csv(F.concat("ligne", F.lit("," + END)), F.lit(", ".join(f"{name} string" for name in names)), CSV_OPTIONS)
    end = F.array_position("_all", F.lit(END)).cast("int")
    return (
        lines.withColumn("_csv", fields)
        .withColumn("_all", F.transform(F.array(*[F.col(f"_csv.{name}") for name in names]), lambda value: F.nullif(value, F.lit(""))))
        .withColumn("_n", F.when(end > 0, end - 1).otherwise(width + 1))
        .withColumn("_f", F.slice("_all", F.lit(1), F.col("_n"))).drop("_csv", "_all")
    )


def _headers(fields: DataFrame) -> DataFrame:
    """One row per file: its header names, as written."""
    return fields.filter(F.col("num_ligne") == 1).select("fichier", F.col("_f").alias("entete"))


def _missing(header: Column) -> Column:
    required = F.array(*[F.lit(c) for c in S.REQUIRED_COLUMNS])
    return F.array_sort(F.array_except(required, F.coalesce(header, F.array().cast("array<string>"))))


def header_report(lines: DataFrame) -> DataFrame:
    """Per file: header width, required columns missing, unknown columns, data
    lines, lines whose field count differs from the header's, and the verdict
    ('accepte' or 'rejete')."""
    known = F.array(*[F.lit(c) for c in S.FILE_COLUMNS])
    fields = with_fields(lines)
    heads = stored(_headers(fields), "headers")
    data = fields.filter(F.col("num_ligne") > 1).select("fichier", F.col("_n").alias("_nf"))
    counts = data.join(heads.select("fichier", F.size("entete").alias("_nh")), "fichier").groupBy("fichier").agg(
        F.count(F.lit(1)).alias("nb_lignes_donnees"),
        F.count_if(F.col("_nf") != F.col("_nh")).alias("nb_lignes_mal_formees"))
    missing = _missing(F.col("entete"))
    return heads.join(counts, "fichier", "left").select(
        "fichier",
        F.size("entete").cast("int").alias("nb_colonnes"),
        missing.alias("colonnes_manquantes"),
        F.array_sort(F.array_distinct(F.array_except(F.col("entete"), known))).alias("colonnes_inconnues"),
        F.coalesce(F.col("nb_lignes_donnees"), F.lit(0)).cast("long").alias("nb_lignes_donnees"),
        F.coalesce(F.col("nb_lignes_mal_formees"), F.lit(0)).cast("long").alias("nb_lignes_mal_formees"),
        F.when(F.size(missing) > 0, "rejete").otherwise("accepte").alias("verdict"),
    )


@dataclass
class Extracted:
    rows: DataFrame
    rejected_files: DataFrame
    rejected_lines: DataFrame


def extract(lines: DataFrame, extra_columns: list[str] | None = None) -> Extracted:
    """Bind the data lines of accepted files by header name.

    Known columns come first, then ``extra_columns`` (by default every other
    name found in a header, in code-point order), null for files without them.
    A file missing a required column is rejected whole; a line with more
    fields than its header is rejected; a short line gets nulls.
    """
    fields = with_fields(lines)
    heads = stored(_headers(fields).withColumn("_missing", _missing(F.col("entete"))), "headers")
    if extra_columns is None:
        names = heads.select(F.explode("entete").alias("c")).distinct().collect()
        known = set(S.FILE_COLUMNS)
        extra_columns = sorted({r.c for r in names if r.c and r.c not in known})
    # Each column's place is looked up once a file.  Doing so for every row makes code too long for the JVM to compile.
    columns = list(S.FILE_COLUMNS) + list(extra_columns)
    places = F.array(*[F.array_position("entete", F.lit(c)).cast("int") for c in columns])
    accepted = heads.filter(F.size("_missing") == 0).select("fichier", F.size("entete").alias("_width"), places.alias("_places"))
    rejected_files = heads.filter(F.size("_missing") > 0).select(
        "fichier", F.col("_missing").alias("colonnes_manquantes"))
    data = fields.filter(F.col("num_ligne") > 1).join(accepted, "fichier")
    too_long = F.col("_n") > F.col("_width")
    rejected_lines = data.filter(too_long).select("fichier", "num_ligne", "ligne")

    values = F.transform("_places", lambda place: F.when(place > 0, F.try_element_at("_f", place)))
    rows = data.filter(~too_long).withColumn("_values", values).select("fichier", "num_ligne", *[F.col("_values")[i].alias(c) for i, c in enumerate(columns)])
    return Extracted(rows, rejected_files, rejected_lines)


@dataclass
class ExtractResult:
    raw_path: str
    rejected_files_path: str
    rejected_lines_path: str
    rows: int


def extract_to_raw(lines: DataFrame, raw_path: str) -> ExtractResult:
    """Extract landed lines into the raw layer at ``raw_path`` (replaced),
    count the rows read, and write the rejected files (with their missing
    columns) and rejected over-long lines next to it."""
    from momoflow.sources.layers import write_raw_layer

    ex = extract(lines)
    n = write_raw_layer(ex.rows, raw_path)
    files_path, lines_path = raw_path + "_fichiers_rejetes", raw_path + "_lignes_rejetees"
    ex.rejected_files.write.mode("overwrite").parquet(files_path)
    ex.rejected_lines.write.mode("overwrite").parquet(lines_path)
    return ExtractResult(raw_path, files_path, lines_path, n)
