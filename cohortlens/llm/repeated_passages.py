"""Remove passages that an earlier document already holds, by grouping suffixes and comparing hashes.

A passage repeats if ``DEPTH`` bytes in a row also stand in a document with a
smaller id.  Suffixes with the same first ``DEPTH`` bytes are brought together in
two passes from coarse to fine, without putting them in byte order:

1. by their anchor, the ``DIGIT`` bytes with the smallest hash among the first
   ``DEPTH``.  Neighbouring suffixes share anchors, so a run of about 18 of them
   is one row.  Runs whose anchor one document has to itself are dropped;
2. by a 64-bit hash of all ``DEPTH`` bytes, among the suffixes that share an anchor.  Equal ones
   are exactly the repeated passages.

A fixed-size bitmap tells the second pass which anchors are shared.  A position
in it may stand for several anchors, which lets some runs through in vain and
changes no result.  Once it is half full, a join with the shared anchors holds
those runs back.

The runs of an anchor that is very frequent are dealt over ``SHARES`` groups.  A
suffix that is the first of its kind in its group is compared with the first ones
of the other groups afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import with_text_results
from cohortlens.workspace import materialize, run_folder

DEPTH = 50
DIGIT = 16
KEY_BITS = 40  # of an anchor's hash, enough to count anchors
MAP_BITS = 28  # positions of the bitmap: 32 MB
MAP_PARTS = 256  # pieces that tasks build side by side
MAP_FILL = 0.5  # share of the bitmap in use from which it no longer suffices
OFTEN = 16  # runs of an anchor in one text from which each is counted
FREQUENT = 10_000  # runs of an anchor that one task takes, or more in a large corpus:
FREQUENT_SHARE = 1 << 22  # one for so many bytes, so at most this many anchors are frequent
SHARES = 128  # groups for the runs of a frequent anchor
BLOCK = 1 << 23  # bytes looked at together
BROADCAST_CUTS = 8_000_000  # numbers; longer lists of cuts are joined by a shuffle

SPLIT = 1 << 32  # in front of a place: the number of a frequent anchor's group, from 1

_MIX = np.uint64(0xFF51AFD7ED558CCD)
_FACTORS = np.random.default_rng(8).integers(0, 1 << 63, 9, np.uint64) | np.uint64(1)
_POSITION = np.uint64(2 * BLOCK - 1)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * _MIX
    return values ^ (values >> np.uint64(29))


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number."""
    out = data.astype(np.uint64)
    for step in (1, 2, 4):
        out = out[:-step] | out[step:] << np.uint64(8 * step)
    return out


def _joined(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and where each text begins and the last ends."""
    encoded = [t.encode() if t else b"" for t in texts]
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)])


def runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring suffixes with one anchor: its hash, the first suffix and their number.

    Only suffixes with ``DEPTH`` bytes left in their own text count.
    """
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    for begin in range(0, len(data) - DEPTH + 1, BLOCK):
        part = data[begin : begin + BLOCK + DEPTH - 1]
        eights = _eights(part)
        grams = _mix(eights[:-8] * _FACTORS[0] + eights[8:] * _FACTORS[1])
        # A position in the low bits makes the leftmost of equal hashes the smallest.
        least = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        width, reach = DEPTH - DIGIT + 1, 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        suffixes = np.flatnonzero(left[begin : begin + len(least)] >= DEPTH)
        at = (least[suffixes] & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        count = np.diff(np.append(first, len(at)))
        found.append((grams[at[first]], begin + suffixes[first], count))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def _keys(anchors: np.ndarray) -> np.ndarray:
    return anchors >> np.uint64(64 - KEY_BITS)


def _anchor_keys(texts: list) -> list:
    """The anchors of each text, shortened: once, or as often as it holds them if that is ``OFTEN`` or more."""
    data, bounds = _joined(texts)
    anchors, start, _ = runs(data, bounds)
    owner = np.searchsorted(bounds, start, "right") - 1
    both, times = np.unique((owner.astype(np.uint64) << np.uint64(KEY_BITS)) | _keys(anchors), return_counts=True)
    both = np.repeat(both, np.where(times < OFTEN, 1, times))
    offsets = np.searchsorted(both >> np.uint64(KEY_BITS), np.arange(len(texts) + 1, dtype=np.uint64))
    keys = (both & np.uint64((1 << KEY_BITS) - 1)).astype(np.int64)
    return [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(keys))]


def _shared_anchors(docs: DataFrame) -> DataFrame:
    """``key`` and ``count`` of every anchor that several documents hold, or one document very often."""
    keys = with_text_results(docs, "text", "keys array<long>", lambda: _anchor_keys)
    return keys.select(F.explode("keys").alias("key")).groupBy("key").count().where("count > 1")


def _anchor_map(shared: DataFrame, frequent: int) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap with a bit for every shared anchor, and the anchors with more than ``frequent`` runs, in order."""
    size = (1 << MAP_BITS) // MAP_PARTS
    placed = shared.select(
        F.col("key").bitwiseAND((1 << MAP_BITS) - 1).alias("place"), F.when(F.col("count") > frequent, F.col("key")).alias("often")
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps: dict[int, np.ndarray] = {}
        often: dict[int, list] = {}
        for batch in batches:
            parts, bits = np.divmod(batch.column("place").to_numpy(), size)
            for part in np.unique(parts).tolist():
                here = parts == part
                maps.setdefault(part, np.zeros(size, bool))[bits[here]] = True
                often.setdefault(part, []).extend(batch.column("often").filter(pa.array(here)).drop_null().to_pylist())
        packed = [np.packbits(bits).tobytes() for bits in maps.values()]
        columns = [pa.array(list(maps), pa.int32()), pa.array(packed, pa.binary()), pa.array(list(often.values()), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "bits", "often"])

    bitmap = np.zeros((MAP_PARTS, size // 8), np.uint8)
    frequent_keys = [np.zeros(0, np.int64)]
    by_part = placed.repartition((F.col("place") / size).cast("int"))
    for row in by_part.mapInArrow(build, "part int, bits binary, often array<long>").toLocalIterator():
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
        frequent_keys.append(np.array(row.often, np.int64))
    return bitmap.ravel(), np.sort(np.concatenate(frequent_keys))


def _stretches(texts: list, bitmap: np.ndarray, frequent: np.ndarray) -> list:
    """For each text the runs with a shared anchor: the anchor, the place and all bytes of the suffixes.

    The place of a run with a frequent anchor has ``SPLIT`` added.
    """
    data, bounds = _joined(texts)
    anchors, start, count = runs(data, bounds)
    place = (_keys(anchors) & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)
    live = np.flatnonzero(bitmap[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1)
    anchors, start, length = anchors[live], start[live], count[live] + DEPTH - 1
    ends = np.append(0, np.cumsum(length))
    content = data[np.repeat(start - ends[:-1], length) + np.arange(ends[-1])]
    offsets = np.searchsorted(start, bounds)
    owner = np.repeat(bounds[:-1], np.diff(offsets))
    binary = pa.Array.from_buffers(pa.binary(), len(live), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(content)])
    keys = _keys(anchors).astype(np.int64)
    split = np.searchsorted(frequent, keys, "right") > np.searchsorted(frequent, keys)
    columns = [pa.array(anchors.view(np.int64)), pa.array(start - owner + split * SPLIT), binary]
    rows = pa.StructArray.from_arrays(columns, ["anchor", "at", "content"])
    return [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), rows)]


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes that equal one of an earlier document; rows come ordered by anchor, group and id.

    Of an anchor that continues in the next batch, each different suffix is
    carried over once, with the first id that holds it.  Where an anchor has
    several groups, suffixes without an earlier equal in their own group follow
    with their hash, as another group may hold one.
    """
    open_anchor, open_hashes, open_ids = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, anchors, at = (batch.column(i).to_numpy() for i in range(3))
        group, at = np.divmod(at, SPLIT)
        shift = group.astype(np.uint64) * _MIX  # makes each group an anchor of its own
        anchors = anchors.view(np.uint64) + shift
        content = pa.array(batch.column(3))
        ends = np.frombuffer(content.buffers()[1], np.int32)[content.offset : content.offset + len(content) + 1].astype(np.int64)
        data = np.frombuffer(content.buffers()[2], np.uint8)[ends[0] : ends[-1]]
        count = np.diff(ends) - DEPTH + 1
        run = np.repeat(np.arange(len(ids)), count)
        within = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        suffix = (ends[:-1] - ends[0])[run] + within
        eights = _eights(data)
        hashes = anchors[run]
        for factor, step in zip(_FACTORS[2:], (0, 8, 16, 24, 32, 40, DEPTH - 8), strict=True):
            hashes = hashes + _mix(eights[suffix + step] * factor)

        goes_on = open_anchor == anchors[0]
        if not goes_on:
            open_hashes, open_ids = open_hashes[:0], open_ids[:0]
        carried = len(open_hashes)
        own = hashes
        hashes, owners = np.concatenate([open_hashes, hashes]), np.concatenate([open_ids, ids[run]])
        order = np.argsort(hashes, kind="stable")  # keeps ids in order among equal suffixes
        new = np.concatenate([[True], np.diff(hashes[order]) != 0])
        firsts = order[new]
        repeated = np.empty(len(hashes), bool)
        repeated[order] = owners[order] > owners[firsts][np.cumsum(new) - 1]

        last = anchors[-1]
        of_last = firsts[np.concatenate([np.full(carried, last == open_anchor), anchors[run] == last])[firsts]]
        open_anchor, open_hashes, open_ids = last, hashes[of_last], owners[of_last]

        repeated = repeated[carried:]
        begins = repeated & ~(np.concatenate([[False], repeated[:-1]]) & (within > 0))
        begin = np.flatnonzero(begins)
        length = np.bincount(np.cumsum(begins)[repeated] - 1, minlength=len(begin)) + DEPTH - 1
        first = np.flatnonzero(~repeated & (group[run] > 0))
        place = np.concatenate([begin, first])
        length = np.concatenate([length, np.full(len(first), DEPTH)])
        suffix = np.concatenate([np.zeros(len(begin), np.uint64), own[first] - shift[run[first]]]).view(np.int64)
        columns = [ids[run[place]], (at[run[place]] + within[place]).astype(np.int32), length.astype(np.int32)]
        columns = [*map(pa.array, columns), pa.array(suffix, mask=np.arange(len(place)) < len(begin))]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "at", "length", "suffix"])


def _united(rows: list) -> list:
    """Overlapping and touching stretches of each document as one: start, end, start, end, ..."""
    united = []
    for row in rows:
        cuts: list[int] = []
        for at, length in sorted((part["at"], part["length"]) for part in row):
            if cuts and at <= cuts[-1]:
                cuts[-1] = max(cuts[-1], at + length)
            else:
                cuts += [at, at + length]
        united.append(cuts)
    return [united]


def find_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``cuts``, the byte ranges (start, end, start, end, ...) that repeat an earlier document.

    Only documents with such ranges have a row.  Rows that share an id are one
    document with one text; rows without an id neither repeat nor are repeated.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    spark = docs.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared = _shared_anchors(texts)
    bitmap, frequent = _anchor_map(shared, max(FREQUENT, size // FREQUENT_SHARE))
    full = int(np.bitwise_count(bitmap).sum()) > MAP_FILL * (1 << MAP_BITS)
    sent = spark.sparkContext.broadcast((bitmap, frequent))
    stretch = "array<struct<anchor:long,at:long,content:binary>>"
    found = with_text_results(texts, "text", f"runs {stretch}", lambda: lambda part: _stretches(part, *sent.value), ["id"])
    rows = found.select("id", F.explode("runs").alias("run")).select("id", "run.*")
    if full:
        rows = rows.join(shared, F.shiftrightunsigned("anchor", 64 - KEY_BITS) == F.col("key"), "left_semi")
    group = F.shiftright("at", 32)
    dealt = F.when(group > 0, F.shiftleft(F.pmod(F.xxhash64("id", "at"), F.lit(SHARES)), 32)).otherwise(0)
    ordered = (
        rows.select("id", "anchor", (F.col("at") + dealt).alias("at"), "content")
        .repartition("anchor", group)
        .sortWithinPartitions("anchor", group, "id")
    )
    # Written, as it is read three times.
    equal = materialize(ordered.mapInArrow(_repeats, "id long, at int, length int, suffix long"), run_folder(spark, "passages"))
    firsts = equal.where("suffix is not null")
    earliest = firsts.groupBy("suffix").agg(F.min("id").alias("earliest"))
    later = firsts.join(earliest, "suffix").where("id > earliest")
    repeats = equal.where("suffix is null").select("id", "at", "length").unionByName(later.select("id", "at", "length"))
    gathered = repeats.groupBy("id").agg(F.collect_set(F.struct("at", "length")).alias("parts"))
    return with_text_results(gathered, "parts", "cuts array<int>", lambda: _united, ["id"])


def _with_cuts(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """``docs`` and ``__cuts``, the ranges to take out of each text; null where there are none."""
    cuts = find_repeats(docs, id_column, text).select(F.col("id").alias("__id"), F.col("cuts").alias("__cuts")).checkpoint()
    # Few cuts go to the texts; for many, the texts are shuffled to them.
    if (cuts.agg(F.sum(F.size("__cuts") + 8)).first()[0] or 0) <= BROADCAST_CUTS:
        cuts = F.broadcast(cuts)
    return docs.join(cuts, F.col(id_column) == F.col("__id"), "left").drop("__id")


def _remaining(row: dict) -> bytes:
    data, cuts = (row["text"] or "").encode(), row["cuts"] or []
    return b"".join(data[a:b] for a, b in zip([0, *cuts[1::2]], [*cuts[::2], len(data)], strict=True))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The id, ``n_bytes`` of the text, ``kept``, its remaining bytes, and the ``cuts`` taken out.

    One row per input row.  A null text counts as empty.  Other columns of
    ``docs`` are ignored, whatever their names.
    """
    rows = _with_cuts(docs.select(id_column, text), id_column, text).select(
        id_column,
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce("__cuts", F.array().cast("array<int>")).alias("cuts"),
        F.struct(F.col(text).alias("text"), F.col("__cuts").alias("cuts")).alias("both"),
    )
    keep = [id_column, "n_bytes", "cuts"]
    return with_text_results(rows, "both", "kept binary", lambda: lambda part: [[_remaining(row) for row in part]], keep)


def cut_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: str = "n_chars") -> DataFrame:
    """``docs`` with repeated passages taken out of the texts, all columns in place.

    A character of which a cut took some bytes goes with them.  If there is a
    column ``length``, it is set to the characters left where a text changed.
    """
    cut = _with_cuts(docs, id_column, text)
    changed = cut.where("__cuts is not null").withColumn("__both", F.struct(F.col(text).alias("text"), F.col("__cuts").alias("cuts")))
    decoded = with_text_results(
        changed,
        "__both",
        "__left string",
        lambda: lambda part: [[_remaining(row).decode("utf-8", "ignore") for row in part]],
        docs.columns,
    )
    new = {text: F.col("__left")} | ({length: F.length("__left").cast(docs.schema[length].dataType)} if length in docs.columns else {})
    decoded = decoded.select(*(new.get(c, F.col(c)).alias(c) for c in docs.columns))
    return cut.where("__cuts is null").drop("__cuts").unionByName(decoded)
