"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents its predecessor kept and the
data folder. `run` writes each stage's result as Parquet and reads it back for the next,
so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from momoflow.llm.mixing import mix_documents
from momoflow.llm.near_duplicates import near_duplicate_groups
from momoflow.llm.packing import pack, tokenizer_definition
from momoflow.llm.quality import quality_score, train_quality
from momoflow.llm.tables import written
from momoflow.llm.toxicity import toxicity_score, train_toxicity
from momoflow.sources.tables import read_table

#: A document goes when its quality is below this, or its toxicity at least this.
MIN_QUALITY = 0.3
MAX_TOXICITY = 0.5
#: Texts that share this percentage of their word sequences, or more, are near-duplicates.
NEAR_PERCENT = 80


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose lines are mostly junk."""
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(model, F.col("text")) >= MIN_QUALITY)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read like those labelled toxic."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(model, F.col("text")) < MAX_TOXICITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id, or any id at all.

    Rows get a key of their own, so that repeated rows and rows without an id are grouped
    like all others. Texts without words are copies only of those with the same id.
    Kept rows are marked by one bit each, which goes to the rows, so that no text is shuffled for it.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(row.cast("string")).alias("content"), F.monotonically_increasing_id().alias("key"))
    rows = written(docs.select(row.alias("row"), order.alias("order")), "near-rows")
    key, wordless = F.col("order.key"), F.col("n_shingles") == 0
    groups = near_duplicate_groups(rows.select(key.alias("doc_id"), F.col("row.text").alias("text")), NEAR_PERCENT).withColumnRenamed("doc_id", "member")
    same_id = F.when(wordless, F.col("order.doc_id"))
    group = [same_id.alias("same_id"), F.when(same_id.isNull(), F.col("component_id")).alias("component")]
    kept = groups.join(rows.select("order"), F.col("member") == key).groupBy(*group).agg(F.min("order").alias("first")).select(F.col("first.key").alias("kept_key"))
    marks = written(kept.groupBy(F.bitmap_bucket_number("kept_key").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("kept_key")).alias("marks")), "near-kept")
    place = F.bitmap_bit_position(key)
    byte = F.conv(F.hex(F.substring("marks", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(marks), F.bitmap_bucket_number(key) == F.col("bucket")).where(F.getbit(byte, (place % 8).cast("int")) == 1).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that each source reaches its target number of words."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, laid out in training sequences."""
    return pack(docs, tokenizer_definition()).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
