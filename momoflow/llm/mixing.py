"""Mixing sources to target word totals by Pareto order sampling.

Each source gets a target number of words. A target of 1.7 times the source's
size means one certain copy of every document plus a sample of about 0.7 of its
words. Long documents are likelier to get that extra copy: the probability grows with
the square root of their length class, up to 1. The sample ranks documents by Pareto
order: the odds of a uniform draw divided by the odds of inclusion, smallest first,
until the words are reached. The draw is a hash of the document, so reruns agree.

The ranking is never sorted as a whole. Word totals per rank interval find the
interval in which a source's sample ends, and only the documents of that interval
are ordered. The outcome is one cut-off rank per source; applying it needs no
shuffle of the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from momoflow.llm.tables import word_count, written
from momoflow.sources.tables import read_table

#: Documents in a rank interval of a source, about.
INTERVAL_DOCUMENTS = 2000


def _draw(doc_id: Column, text: Column, seed: int) -> Column:
    """A uniform number strictly between 0 and 1, fixed by the document and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(doc_id, text, F.lit(seed)), 12)
    return (bits.cast("double") + 0.5) / float(1 << 52)


def _rank(draw: Column, inclusion: Column) -> Column:
    """Pareto rank q = odds(draw) / odds(inclusion), mapped to (0, 1) by q / (1 + q)."""
    a, b = draw * (1 - inclusion), inclusion * (1 - draw)
    return a / (a + b)


def _length_class(text: Column) -> Column:
    """Texts of one class differ in length by a factor of less than 2; null counts as empty."""
    return F.floor(F.log2(F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1.0))).cast("int")


def _same_class() -> Column:
    """Whether document `d` belongs to row `p` of the plan."""
    return F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.length_class") == F.col("p.length_class"))


def inclusion_by_length(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """The inclusion probability of each length class in each source, one row each.

    It is in proportion to sqrt(2) ** class, at most 1, so that the words expected add up to
    the source's `quota`. Classes reach 1 in order, longest first, so running sums give
    the common factor directly.
    """
    longest_first = Window.partitionBy("source").orderBy(F.desc("length_class"))
    weighted = F.col("weight") * F.col("words")
    return (
        drawn.groupBy("source", "length_class").agg(F.sum("size").alias("words"))
        .withColumn("weight", F.pow(F.lit(2.0), F.col("length_class") / 2))
        .withColumn("certain", F.sum("words").over(longest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("words"))
        .withColumn("sharing", F.sum(weighted).over(longest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .alias("c").join(plan.alias("p"), F.col("c.source").eqNullSafe(F.col("p.source"))).select("p.*", "length_class", "weight", "certain", "sharing")
        .withColumn("factor", F.max(F.try_divide(F.col("quota") - F.col("certain"), "sharing")).over(Window.partitionBy("source")))
        .withColumn("inclusion", F.when(F.col("quota") > 0, F.least(F.lit(1.0), F.col("factor") * F.col("weight"))).otherwise(0.0))
        .drop("weight", "certain", "sharing", "factor")
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """Target words of each source of `sizes` (source, size).

    Sources in code point order, null last, take `weights` in turn and divide
    `share` of all words by weight. A source stops at `max_repeats` times its own
    size, and the others divide the rest, until none is above. Sources sorted by
    their limit per weight stop in that order, so running sums give the common
    words per weight directly. One row per source.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumn("number", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(cycle, (F.col("number") - 1) % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * float(max_repeats))
        .withColumn("stopped", F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("limit"))
        .withColumn("sharing", F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("per_weight", F.max((F.sum("source_size").over(everything) * float(share) - F.col("stopped")) / F.col("sharing")).over(everything))
        .select("source", "source_size", "documents", F.least("limit", F.col("per_weight") * F.col("weight")).alias("target"))
    )


def sampling_plan(drawn: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """One row per source and length class of `drawn` (source, length_class, size, draw): the
    source's target, the certain copies of every document, the inclusion probability of one
    more copy and the Pareto rank below which a document gets it. `filler` is the rank of the one
    document above the cut-off whose size best fills what is left of the target."""
    plan = (
        source_targets(drawn, weights, share, max_repeats)
        .withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
        .withColumn("quota", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("intervals", F.ceil(F.col("documents") / INTERVAL_DOCUMENTS))
    )
    plan = written(inclusion_by_length(drawn, plan), "mixing-plan")
    ranked = (
        drawn.alias("d").join(plan.where("inclusion > 0").alias("p"), _same_class())
        .select("p.source", "d.size", "p.quota", "p.intervals", _rank(F.col("d.draw"), F.col("p.inclusion")).alias("rank"))
        .withColumn("interval", F.floor(F.col("rank") * F.col("intervals")))
    )
    by_source = Window.partitionBy("source").orderBy("interval").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_interval = (
        ranked.groupBy("source", "interval", "quota", "intervals").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(by_source) - F.col("words"))
        .where((F.col("before") < F.col("quota")) & (F.col("before") + F.col("words") >= F.col("quota")))
        .select("source", "interval", "before")
    )
    by_rank = Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("source")
    fits = F.col("end") <= F.col("quota")
    cutoffs = (
        ranked.alias("r").join(last_interval.alias("l"), F.col("r.source").eqNullSafe(F.col("l.source")) & (F.col("r.interval") == F.col("l.interval")))
        .groupBy("r.source", "rank", "quota", "before").agg(F.sum("size").alias("words"))
        .withColumn("end", F.col("before") + F.sum("words").over(by_rank))
        .withColumn("gap", F.col("quota") - F.coalesce(F.max(F.when(fits, F.col("end"))).over(whole), F.col("before")))
        .where(~fits)
        .groupBy("source")
        .agg(
            F.min("rank").alias("cutoff"),
            F.min_by(F.when(F.abs(F.col("words") - F.col("gap")) < F.col("gap"), F.col("rank")), F.abs(F.col("words") - F.col("gap"))).alias("filler"),
        )
    )
    return (
        plan.alias("p").join(cutoffs.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
        .select("p.source", "length_class", "source_size", "target", "copies", "inclusion", F.coalesce("cutoff", F.lit(1.0)).alias("cutoff"), "filler")
    )


def _copies(draw: Column) -> Column:
    """Copies that a document with this draw gets under its source's plan `p`."""
    rank = _rank(draw, F.col("p.inclusion"))
    extra = (F.col("p.inclusion") > 0) & ((rank < F.col("p.cutoff")) | rank.eqNullSafe(F.col("p.filler")))
    return F.col("p.copies") + extra.cast("int")


def mix_report(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: float = 2.0, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    `documents` needs doc_id, text and source; other columns are ignored. Returns
    doc_id, size (words), source_size, target (of its source), taken and copies,
    one row per input row. Null or blank texts have size 0 and take 0 words. Null
    sources form a source of their own. Equal rows share one decision. A source's
    taken words fall short of its target, or pass it, by less than one document's size.
    """
    drawn = written(
        documents.select("doc_id", "source", _length_class(F.col("text")).alias("length_class"), word_count(F.col("text")).alias("size"), _draw(F.col("doc_id"), F.col("text"), seed).alias("draw")),
        "mixing-sizes",
    )
    plan = written(sampling_plan(drawn, weights, share, max_repeats), "mixing-cutoffs")
    return (
        drawn.alias("d").join(plan.alias("p"), _same_class())
        .withColumn("taken_copies", _copies(F.col("d.draw")))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("taken_copies")).alias("taken"), F.col("taken_copies").alias("copies"))
    )


def mix_documents(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: float = 2.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: every column of `documents`, each row as often as the mix takes it."""
    draw = _draw(F.col("doc_id"), F.col("text"), seed)
    drawn = written(documents.select("source", _length_class(F.col("text")).alias("length_class"), word_count(F.col("text")).alias("size"), draw.alias("draw")), "mixing-sizes")
    plan = written(sampling_plan(drawn, weights, share, max_repeats), "mixing-cutoffs")
    draw = _draw(F.col("d.doc_id"), F.col("d.text"), seed)
    return (
        documents.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (_length_class(F.col("d.text")) == F.col("p.length_class")))
        .withColumn("copy of a row", F.explode(F.array_repeat(F.lit(True), _copies(draw))))
        .select("d.*")
    )


def mixed_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents at 150 % of their size takes from each."""
    return mix_report(read_table(spark, data_dir, "documents"))
