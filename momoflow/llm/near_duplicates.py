"""Near-duplicate documents by MinHash, with Bayesian pruning and exact verification.

A document is its set of distinct five-word shingles; two are linked when the
sets' Jaccard similarity reaches a threshold, and linked documents form groups.

1. Each text yields one record: set size, a key of the whole set, band hashes and a
   sketch of one byte per hash function. Texts with equal sets share a key and go on
   as one.
2. Texts that agree in a band share a bucket. Each is compared with the bucket's
   first member only, so a group of thousands costs thousands of comparisons.
3. Buckets whose members have not all met in one group are compared in full, between
   groups only, in blocks of bounded size. No link is lost to the shortcut of step 2.

A comparison reads sketches batch by batch and stops once the posterior probability
of reaching the threshold falls under `MISS_PROBABILITY`. Pairs that survive are
verified on the full shingle sets of their texts. In step 3 the texts that have such pairs
come to their block once each, and only links that join two groups leave it, so many
texts just under the threshold don't multiply into rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from momoflow.llm.tables import written
from momoflow.llm.textbatch import LOWER, TOKEN_BYTES, TextSlice, find_words, mixed, ngram_hashes, text_slices
from momoflow.sources.tables import read_table

SHINGLE_WORDS = 5
#: Hash functions a band, and the probability that two texts just at the threshold share no band, at most.
BAND_ROWS, BAND_MISS = 6, 1 / 80_000
HASHES, BATCH = 512, 64
MISS_PROBABILITY = 1e-5
#: Members of a bucket that are compared with each other in one step.
BLOCK = 1024

_FACTORS = (np.random.default_rng(5).integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]


def shingle_sets(part: TextSlice) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text with fewer words than a
    shingle has its whole word sequence as the only one; without words, none."""
    words = find_words(part, TOKEN_BYTES, LOWER)
    shingles, first = ngram_hashes(words, SHINGLE_WORDS)
    for i in range(len(part)):
        if first[i + 1] > first[i]:
            yield np.unique(shingles[first[i] : first[i + 1]])
        else:
            short = np.uint64(0)
            for word in words.hash[words.first[i] : words.first[i + 1]]:
                short = mixed(np.array([short ^ word]))[0]
            yield np.array([short] if words.first[i + 1] > words.first[i] else [], np.uint64)


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(16)).astype(np.uint32)
    for at in range(0, len(values), 1024):
        np.minimum(low, (_FACTORS * values[None, at : at + 1024]).min(1), out=low)
    return low


def bands_needed(percent: int) -> int:
    """The fewest bands that miss a similarity of `percent` with a probability of at most `BAND_MISS`."""
    return int(np.ceil(np.log(BAND_MISS) / np.log1p(-((percent / 100) ** BAND_ROWS))))


def _signatures(batches: Iterator[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for part in text_slices(batch.column("text")):
            sizes, sums, mixes, bands, sketches = [], [], [], [], []
            for shingles in shingle_sets(part):
                low = _minima(shingles)
                sizes.append(len(shingles))
                sums.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
                mixes.append(int(np.bitwise_xor.reduce(mixed(shingles), initial=np.uint64(0)).view(np.int64)))
                keys = np.arange(1, n_bands + 1).astype(np.uint64)
                for column in low[: n_bands * BAND_ROWS].reshape(n_bands, BAND_ROWS).T:
                    keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
                bands.append(keys.view(np.int64) if len(shingles) else keys[:0].view(np.int64))
                sketches.append(((low * np.uint32(0x85EBCA6B)) >> np.uint32(24)).astype(np.uint8).tobytes() if len(shingles) else b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(part)), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(mixes, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "set_sum", "set_mix", "bands", "sketch"],
            )
            row += len(part)


def matches_needed(percent: int) -> np.ndarray:
    """For 64, 128, ... compared bytes, the fewest equal ones with which the similarity may
    still reach `percent`, at a uniform prior and a miss probability of `MISS_PROBABILITY`."""
    similarity = (np.arange(2000) + 0.5) / 2000
    equal = similarity + (1 - similarity) / 256
    needed = []
    for n in range(BATCH, HASHES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        weight = m * np.log(equal) + (n - m) * np.log1p(-equal)
        weight = np.exp(weight - weight.max(1, keepdims=True))
        reaches = weight[:, similarity >= percent / 100].sum(1) / weight.sum(1)
        needed.append(int(np.argmax(reaches >= MISS_PROBABILITY)))
    return np.array(needed)


def plausible(left: np.ndarray, right: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Which rows of two sketch matrices may be similar enough, batch by batch."""
    alive, equal = np.arange(len(left)), np.zeros(len(left), np.int64)
    for step, least in enumerate(needed):
        part = slice(step * BATCH, (step + 1) * BATCH)
        equal = equal + (left[alive, part] == right[alive, part]).sum(1)
        alive, equal = alive[equal >= least], equal[equal >= least]
    return alive


def _sketch_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), HASHES)


def _likely_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The rows of `pairs` (a, b) that survive the comparison of sketches."""
    needed = matches_needed(percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                kept = pa.array(plausible(_sketch_matrix(batch.column("left")), _sketch_matrix(batch.column("right")), needed))
                yield pa.RecordBatch.from_arrays([batch.column("a").take(kept), batch.column("b").take(kept)], names=["a", "b"])

    both = pairs.join(sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("left")), "a").join(sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("right")), "b")
    return both.select("a", "b", "left", "right").mapInArrow(compare, pairs.schema)


def _verified(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The rows of `pairs` (a, b) whose full shingle sets are similar enough."""

    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        sets = [[found for part in text_slices(texts) for found in shingle_sets(part)] for texts in (left, right)]
        shared = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets)]
        return pa.array([100 * n >= percent * (len(a) + len(b) - n) for n, a, b in zip(shared, *sets)], pa.bool_())

    similar.__annotations__ = {"left": pa.Array, "right": pa.Array, "return": pa.Array}
    pairs = written(pairs, "near-candidates")
    ids = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "near-candidate-ids")
    texts = written(documents.join(ids, "doc_id", "left_semi"), "near-candidate-texts")
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a").join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b")
    return written(both.where(F.arrow_udf(similar, "boolean")("left", "right")).select("a", "b"), "near-links")


def linked_groups(links: DataFrame) -> DataFrame:
    """(doc_id, component) of every end of `links` (a, b): the smallest id reachable.

    Each round takes the smallest label among neighbours and then that label's own
    label, so long chains take few rounds.
    """
    edges = written(links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "group-edges")
    labels = written(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component")).withColumnRenamed("a", "doc_id"), "group-labels")
    while True:
        near = edges.join(labels, edges.b == labels.doc_id).groupBy("a").agg(F.min("component").alias("near"))
        nearer = written(
            labels.join(near, labels.doc_id == near.a).select("doc_id", F.col("component").alias("old"), F.least("component", "near").alias("next")), "group-steps"
        )
        jumps = nearer.select(F.col("doc_id").alias("next"), F.col("next").alias("component"))
        stepped = written(nearer.join(jumps, "next").select("doc_id", "component", (F.col("component") != F.col("old")).alias("changed")), "group-labels")
        labels = stepped.select("doc_id", "component")
        if stepped.where("changed").isEmpty():
            return labels


def _blocks(buckets: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """The members of buckets that hold several groups, dealt out to units of comparison.

    A bucket of up to `BLOCK` members is one unit. A larger one is split by a hash of the
    id, and each pair of its parts is a unit: members of the `second` part meet those of the
    first, or all meet all where a unit is `alone`.
    """
    placed = buckets.select("bucket", "doc_id").join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    open_buckets = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where("low != high")
    return (
        placed.join(open_buckets.select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "bucket")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("unit", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
        .join(sketches, "doc_id")
        .select("unit", (F.col("own") > F.col("other")).alias("second"), (F.col("own") == F.col("other")).alias("alone"), "bucket", "bands", "doc_id", "component", "sketch")
    )


def _group_numbers(rows: pa.RecordBatch) -> np.ndarray:
    return np.unique(np.array(rows.column("component").to_pylist()), return_inverse=True)[1]


def _likely_partners(rows: pa.RecordBatch, group: np.ndarray, needed: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of a unit, the rows of other groups that may be similar enough.

    `group` may change between two rows. Texts that share several buckets are compared in
    the first of them only.
    """
    sketch, bands = _sketch_matrix(rows.column("sketch")), rows.column("bands").flatten().to_numpy().reshape(len(rows), -1)
    bucket, alone = rows.column("bucket")[0].as_py(), rows.column("alone")[0].as_py()
    second = rows.column("second").to_numpy(zero_copy_only=False)
    for i in range(len(rows)) if alone else np.flatnonzero(~second):
        others = np.arange(i + 1, len(rows)) if alone else np.flatnonzero(second)
        others = others[group[others] != group[i]]
        others = others[bands[i, (bands[others] == bands[i]).argmax(1)] == bucket]
        others = others[plausible(np.broadcast_to(sketch[i], (len(others), HASHES)), sketch[others], needed)]
        if len(others):
            yield i, others


def _joining_links(rows: pa.RecordBatch, needed: np.ndarray, percent: int) -> pa.RecordBatch:
    """Verified links (a, b) of a unit, each between two groups that no earlier one has joined."""
    sets = [found for part in text_slices(rows.column("text")) for found in shingle_sets(part)]
    group, links = _group_numbers(rows), []
    for i, others in _likely_partners(rows, group, needed):
        sizes = np.array([len(sets[k]) for k in others])
        shingles = np.concatenate([sets[k] for k in others])
        found = sets[i][np.minimum(np.searchsorted(sets[i], shingles), len(sets[i]) - 1)] == shingles
        shared = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
        for k in others[100 * shared >= percent * (len(sets[i]) + sizes - shared)]:
            if group[k] != group[i]:
                links.append((i, k))
                group[group == group[k]] = group[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    ids = rows.column("doc_id")
    return pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], names=["a", "b"])


def _per_unit(rows: DataFrame, compare: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """`compare` over the rows of each unit."""

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by unit; a unit may reach into the next batch."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([rest, batch] if rest is not None else [batch]).combine_chunks()
            if not len(table):
                continue
            found = table.to_batches()[0]
            unit = found.column("unit").to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(np.diff(unit)) + 1])
            for a, b in zip(starts[:-1], starts[1:]):
                yield compare(found.slice(a, b - a))
            rest = found.slice(starts[-1])
        if rest is not None:
            yield compare(rest)

    return rows.repartition("unit").sortWithinPartitions("unit").mapInArrow(units, schema)


def _cross_group_links(blocks: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between texts that share a bucket but not yet a group: enough of them to join all groups that links join."""
    needed = matches_needed(percent)

    def involved(rows: pa.RecordBatch) -> pa.RecordBatch:
        pairs = [np.append(others, i) for i, others in _likely_partners(rows, _group_numbers(rows), needed)]
        return rows.take(pa.array(np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)))

    likely = written(_per_unit(blocks, involved, blocks.schema), "near-likely")
    ids = written(likely.select("doc_id").distinct(), "near-likely-ids")
    texts = written(documents.join(ids, "doc_id", "left_semi"), "near-likely-texts")
    kind = blocks.schema["doc_id"].dataType.simpleString()
    links = _per_unit(likely.join(texts, "doc_id").select(*likely.columns, "text"), lambda rows: _joining_links(rows, needed, percent), f"a {kind}, b {kind}")
    return written(links, "near-links")


def near_duplicate_groups(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group `documents` (doc_id, text) whose similarity reaches `percent` (80 or more).

    Returns one row per document: doc_id, n_shingles, component_id (the smallest id
    of its group) and kept (true for that document). Null and blank texts have no
    shingles and stand alone. Rows without an id stand alone with a null component and
    are kept. Ids are taken to be unique. Other columns are ignored.
    """
    documents = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    n_bands = bands_needed(percent)
    signatures = written(documents.mapInArrow(lambda batches: _signatures(batches, n_bands), f"doc_id {kind}, n_shingles long, set_sum long, set_mix long, bands array<long>, sketch binary"), "near-signatures")
    sets = ["n_shingles", "set_sum", "set_mix"]
    usable = signatures.where("doc_id is not null and n_shingles > 0")
    first = written(usable.groupBy(*sets).agg(F.min("doc_id").alias("first")), "near-sets")
    unique = usable.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    bands = unique.select("doc_id", F.explode("bands").alias("bucket"))
    heads = bands.groupBy("bucket").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head != last").select("bucket", "head")
    buckets = written(bands.join(written(heads, "near-heads"), "bucket"), "near-buckets")
    sketches = written(unique.select("doc_id", "sketch", "bands").join(buckets.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "near-sketches")

    with_head = buckets.where("doc_id != head").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = _verified(_likely_pairs(with_head, sketches, percent), documents, percent)
    rest = _cross_group_links(_blocks(buckets, linked_groups(links), sketches), documents, percent)
    groups = linked_groups(links.unionAll(rest))
    return (
        signatures.select("doc_id", *sets).join(first, sets, "left")
        .join(groups.withColumnRenamed("doc_id", "first"), "first", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("component", "first")).otherwise(F.col("doc_id")))
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
