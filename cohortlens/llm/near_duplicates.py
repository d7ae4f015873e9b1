"""Groups of near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its five-word shingles.  Documents with equal sets are
one class from the start.  Classes that agree in a band of MinHash samples are
candidates.  All samples of a class are also folded into a small parity bitmap,
an odd sketch: the population count of two sketches' XOR estimates a high
similarity closely, so almost only true links reach the exact comparison of the
full sets.

No bucket is paired up.  First every member is compared with the bucket's
smallest, which joins most copies.  Only members outside their bucket's largest
component can still have links to find.  Those whose sketch is close to another
component's are compared with it in blocks of bounded size, which return no more
links than are needed to connect them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import with_text_results
from cohortlens.llm.components import components

SHINGLE_WORDS = 5
BANDS, ROWS = 30, 6  # of 2 million pairs at a similarity of 0.85, about one shares no band
SKETCH_BITS = 512
BLOCK_MEMBERS = 2048  # of a bucket that meet another such block in one task
BROADCAST_IDS = 1_000_000  # ids that may be sent to all workers: 16 MB

_SAMPLES = BANDS * ROWS
_seeds = np.random.default_rng(20)
_SAMPLE_FACTORS = _seeds.integers(0, 1 << 32, _SAMPLES, np.uint32) | np.uint32(1)
_BAND_FACTORS = _seeds.integers(0, 1 << 63, (BANDS, ROWS), np.uint64) | np.uint64(1)
_BIT_FACTORS = _seeds.integers(0, 1 << 63, _SAMPLES, np.uint64) | np.uint64(1)
_WORD_FACTORS = _seeds.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words is one shingle; one without words has none.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(len(words), SHINGLE_WORDS)
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total += _mix(hashes[i : len(hashes) - size + 1 + i] * _WORD_FACTORS[i])
    return np.unique(_mix(total))


def samples(found: np.ndarray) -> np.ndarray:
    """The MinHash samples of a set: its smallest member under each of many orders."""
    short = (found >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(_SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(least, (short[at : at + 1024] * _SAMPLE_FACTORS).min(axis=0), out=least)
    return least


def odd_sketch(least: np.ndarray) -> np.ndarray:
    """One bit per position, set where an odd number of samples falls."""
    at = _mix((least.astype(np.uint64) + np.uint64(1)) * _BIT_FACTORS) % np.uint64(SKETCH_BITS)
    odd = np.bincount(at.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def farthest(similarity: float) -> int:
    """The bits by which the sketches of two sets this similar differ at most, with five standard deviations."""
    missed = _SAMPLES * (1 - similarity)
    same = math.exp(-4 * missed / SKETCH_BITS)  # 2 entries per missed sample
    mean = SKETCH_BITS / 2 * (1 - same)
    from_sampling = (2 * same) ** 2 * missed * similarity
    from_folding = SKETCH_BITS / 4 * (1 - same**2)
    return math.ceil(mean + 5 * math.sqrt(from_sampling + from_folding))


def _signatures(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """``id``, ``n_shingles``, a 128-bit ``set_key``, ``bands`` and ``sketch`` per row; the last three null if empty."""

    def signature(text: str | None) -> tuple:
        found = shingles(text)
        if not len(found):
            return 0, None, None, None
        least = samples(found)
        bands = _mix((least.reshape(BANDS, ROWS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        return len(found), xxhash.xxh3_128_digest(found.tobytes()), bands.view(np.int64), odd_sketch(least)

    def start():
        return lambda texts: list(zip(*map(signature, texts), strict=True))

    results = "n_shingles long, set_key binary, bands array<long>, sketch array<long>"
    return with_text_results(docs.select(F.col(id_column).cast("long").alias("id"), text), text, results, start, ["id"])


def _shingle_sets(docs: DataFrame, id_column: str, text: str, wanted: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` of the wanted documents; rows with one id hold one text."""

    def start():
        return lambda texts: [[shingles(t).view(np.int64) for t in texts]]

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).join(wanted, "id", "left_semi")
    return with_text_results(rows, "text", "shingles array<long>", start, ["id"]).dropDuplicates(["id"])


def _alike(a: Column, b: Column, similarity: float) -> Column:
    """Whether two classes can be similar enough, by their sizes and sketches."""
    size = F.least(a["n"], b["n"]) >= similarity * F.greatest(a["n"], b["n"])
    words = range(SKETCH_BITS // 64)
    differing = sum((F.bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i])) for i in words), F.lit(0))
    return size & (differing <= farthest(similarity))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``percent`` of their union."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"
    )
    counted = both.select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return counted.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b")


def _links_across(outside: DataFrame, members: DataFrame, sets: DataFrame, similarity: float, percent: int) -> DataFrame:
    """Links (a, b) between components, found by members ``outside`` a bucket's largest one."""

    def close(rows: DataFrame, to: DataFrame) -> DataFrame:
        """The rows that have a partner of another component with a close sketch, without pairing them."""
        partner = to.select(F.col("bucket").alias("shared"), F.col("member").alias("other"), F.col("component").alias("elsewhere"))
        apart = (F.col("bucket") == F.col("shared")) & (F.col("component") != F.col("elsewhere"))
        return rows.join(partner, apart & _alike(F.col("member"), F.col("other"), similarity), "left_semi")

    suspects = close(outside, members).checkpoint()
    rows = suspects.withColumn("asks", F.lit(True)).union(close(members, suspects).withColumn("asks", F.lit(False)))
    rows = rows.groupBy("bucket", F.col("member.id").alias("id"), "component").agg(F.max("asks").alias("asks")).checkpoint()
    # Every two blocks of a bucket meet once.
    blocks = rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = rows.join(blocks, "bucket").withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("own", "with"), "high": F.greatest("own", "with")}).join(sets, "id")

    def connect(table: pa.Table) -> pa.Table:
        components = part = table["component"].to_numpy()
        lists = table["shingles"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        ends = np.cumsum(sizes)
        codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
        held = np.zeros(len(codes), np.int64)
        found = []
        for i in np.flatnonzero(table["asks"].to_numpy(zero_copy_only=False)):
            own = codes[ends[i] - sizes[i] : ends[i]]
            held[own] = 1
            common = np.add.reduceat(held[codes], ends - sizes)
            held[own] = 0
            linked = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes - common))
            for j in linked[np.unique(part[linked], return_index=True)[1]]:
                if part[i] != part[j]:
                    found.append((components[i], components[j]))
                    part = np.where(part == part[j], part[i], part)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    chosen = dealt.select("bucket", "low", "high", "id", "component", "asks", "shingles")
    return chosen.groupBy("bucket", "low", "high").applyInArrow(connect, "a long, b long")


def group(docs: DataFrame, id_column: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """Each document's near-duplicate group: the id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their shingle sets share at least ``percent`` of
    their union; a group is all that links reach, named after its smallest id,
    which is the one kept.  One row per input row.  Null and empty texts, and
    rows without an id, are linked with nothing and kept.  Other columns of
    ``docs`` are ignored, whatever their names.
    """
    signed = _signatures(docs, id_column, text).checkpoint()
    linkable = signed.where(F.col("set_key").isNotNull() & F.col("id").isNotNull())
    classes = linkable.groupBy("set_key", "n_shingles", "bands", "sketch").agg(F.min("id").alias("id")).checkpoint()

    member = F.struct("id", F.col("n_shingles").alias("n"), "sketch").alias("member")
    banded = classes.select(F.explode("bands").alias("bucket"), member)
    shared = banded.groupBy("bucket").agg(F.min("member.id").alias("first"), F.count(F.lit(1)).alias("size"))
    # Only classes that share a bucket go on: copies and passages, not the corpus.
    buckets = banded.join(shared.where("size > 1"), "bucket").checkpoint()

    similarity = percent / 100
    leaders = buckets.where("member.id = first").select("bucket", F.col("member").alias("leader"))
    near = (
        buckets.where("member.id > first")
        .join(leaders, "bucket")
        .where(_alike(F.col("leader"), F.col("member"), similarity))
        .select(F.col("leader.id").alias("a"), F.col("member.id").alias("b"))
        .distinct()
    )
    sets = _shingle_sets(docs, id_column, text, buckets.select("member.id").distinct()).checkpoint()
    links = _confirmed(near, sets, percent).checkpoint()
    labels = components(links)

    # Members outside their bucket's largest component have links to find yet.
    labelled = buckets.select("bucket", "member", F.col("member.id").alias("node")).join(labels, "node", "left")
    labelled = labelled.select("bucket", "member", F.coalesce("component", "node").alias("component")).checkpoint()
    largest = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count(F.lit(1)).alias("parts"))
        .where("parts > 1")
    )
    outside = labelled.join(largest, "bucket").where("component != largest").drop("largest", "parts")
    joined = components(_links_across(outside, labelled, sets, similarity, percent).checkpoint())

    named = classes.select("set_key", F.col("id").alias("node")).join(labels, "node", "left")
    named = named.select("set_key", F.coalesce("component", "node").alias("node"))
    named = named.join(joined, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    found = signed.join(named, "set_key", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )
    return found.withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))


def keep_one(docs: DataFrame, id_column: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """The rows of ``docs`` that ``group`` keeps, all columns unchanged.

    Rows that share an id are one document; if several are kept, the one with
    the smallest content stays.  Rows without an id all stay.
    """
    groups = group(docs, id_column, text, percent).where(F.col(id_column).isNotNull())
    ids = groups.groupBy(F.col(id_column).alias("__id")).agg(
        F.bool_and("kept").alias("__kept"), F.count(F.lit(1)).alias("__rows")
    )
    ids = ids.where("not __kept or __rows > 1").checkpoint()
    # Few ids go to the texts; for many, the texts are shuffled to them.
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    marked = docs.join(ids, F.col(id_column) == F.col("__id"), "left").where("__kept is null or __kept")
    single = marked.where("__id is null").drop("__id", "__kept", "__rows")
    repeated = marked.where("__id is not null").drop("__id", "__kept", "__rows")
    row = F.struct(*(F.col(c) for c in docs.columns))
    repeated = repeated.groupBy(id_column).agg(F.min(row).alias("__row")).select("__row.*")
    return single.unionByName(repeated)
