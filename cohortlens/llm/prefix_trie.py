"""Count what conversations share from their first turn on: a trie of prefixes.

A prefix is named by a digest that chains its turns, and each distinct prefix is a
node.  Whole conversations are dealt over shards in any way, so a first turn that
a third of all conversations share burdens no single one.  In a shard, a minimal
perfect hash gives each distinct digest a slot, checked against the digest stored
there.  Counts are scattered into flat arrays by slot and added up through an
array of parent slots, deepest prefixes first.

Each node belongs to one conversation, its smallest, and is counted only in that
one's shard.  So the sums over all shards are those of the whole trie.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 200_000  # after so many prefixes the arrays are closed with the next conversation
ID_RANGE = 100_000  # conversation ids that are joined to one text at most
WORDS = r"[^\x20\x09-\x0D]+"
DIGEST = ["high", "low"]
NO_IDS = hashlib.sha256(b"").hexdigest()


class Slots:
    """A minimal perfect hash: distinct digests (pairs of integers) get the slots 0, 1, 2, ...

    On each level, a digest that is alone at its place in a bit map stays there,
    and the others go on to the next level.  A slot is the rank of such a place.
    """

    def __init__(self, digests: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, used = digests, 0
        while len(left):
            at = self._places(left, len(self.levels), 2 * len(left))
            hits = np.bincount(at, minlength=2 * len(left))
            alone = hits == 1
            self.levels.append((alone, np.cumsum(alone) - 1 + used))
            left, used = left[hits[at] > 1], used + int(alone.sum())
        self.digests = np.zeros_like(digests)
        self.digests[self._ranks(digests)] = digests

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        high, low = digests.view(np.uint64).T
        mixed = (high + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) ^ low
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed >> np.uint64(16)) % np.uint64(size)).astype(np.int64)

    def _ranks(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1, np.int64)
        for level, (alone, ranks) in enumerate(self.levels):
            left = np.flatnonzero(slots < 0)
            at = self._places(digests[left], level, len(alone))
            slots[left] = np.where(alone[at], ranks[at], -1)
        return slots

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slots of ``digests``; an unknown one raises."""
        slots = self._ranks(digests)
        if (slots < 0).any() or (self.digests[slots] != digests).any():
            raise KeyError("a digest is not in the table")
        return slots


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv``, ``depth``, digest, ``words`` of the last turn, and whether the conversation ends, per prefix.

    ``turns`` holds conv, turn, content (the digest of a turn, null for a row
    without one) and words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(rows: list) -> pa.RecordBatch:
            columns = zip(*((conv, depth, *struct.unpack("<qq", digest), words, ends) for conv, depth, digest, words, ends in rows))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["conv", "depth", *DIGEST, "words", "ends"])

        held = None  # the latest prefix, until it is known whether its conversation ends there
        for batch in batches:
            found = []
            for conv, content, words in zip(*(batch.column(c).to_pylist() for c in ("conv", "content", "words"))):
                if held is None or held[0] != conv:
                    if held:
                        found.append((*held, True))
                    held = (conv, 0, bytes(16), 0)
                if content is not None:
                    found.append((*held, False))
                    held = (conv, held[1] + 1, xxhash.xxh3_128_digest(held[2] + content), words)
            if found:
                yield table(found)
        if held:
            yield table([(*held, True)])

    ordered = turns.repartition("conv").sortWithinPartitions("conv", F.col("content").isNotNull(), F.asc_nulls_first("turn"), "content")
    return ordered.mapInArrow(run, "conv long, depth int, high long, low long, words long, ends boolean")


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows in tables of whole conversations."""
    held, rows, latest = [], 0, None
    for batch in batches:
        conv = batch.column("conv").to_numpy()
        start = int(np.searchsorted(conv, conv[-1]))  # of the batch's last conversation
        if rows + start >= SHARD_ROWS and (start or latest != conv[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held, rows, batch = [], 0, batch.slice(start)
        held.append(batch)
        rows, latest = rows + batch.num_rows, conv[-1]
    if held:
        yield pa.Table.from_batches(held)


def count_shard(rows: pa.Table) -> pa.Table:
    """Sums per distinct prefix of the shard, and what is known of the nodes that its conversations own.

    ``rows`` are ordered by conversation and depth.  A row with ``n_convs``
    follows the prefix it belongs to and says that the conversation owns this node.
    """
    columns = {name: rows[name].fill_null(0).to_numpy() for name in rows.column_names}
    facts = rows["n_convs"].is_valid().to_numpy()
    owned = np.flatnonzero(~facts).searchsorted(np.flatnonzero(facts)) - 1  # places of owned prefixes
    n_convs, childless = columns["n_convs"][facts], columns["childless"][facts]
    conv, depth, high, low, words = (columns[name][~facts] for name in ("conv", "depth", *DIGEST, "words"))

    digests = np.column_stack([high, low])
    order = np.lexsort((low, high))
    new = np.ones(len(order), bool)
    new[1:] = (digests[order[1:]] != digests[order[:-1]]).any(axis=1)
    table = Slots(digests[order[new]])
    slot = table.find(digests)

    size = len(table.digests)
    below = np.flatnonzero(depth > 0)
    parent, level = np.full(size, -1, np.int64), np.zeros(size, np.int64)
    parent[slot[below]], level[slot] = slot[below - 1], depth
    counts = np.zeros((size, 2), np.int64)  # childless nodes and saved words of the subtree
    counts[slot[owned]] = np.column_stack([childless, (n_convs - 1) * words[owned]])
    children = np.bincount(parent[slot[owned[depth[owned] > 0]]], minlength=size)
    order = np.argsort(level, kind="stable")
    starts = np.searchsorted(level[order], np.arange(1, level.max(initial=0) + 2))
    for start, end in zip(starts[-2::-1], starts[:0:-1]):
        nodes = order[start:end]
        np.add.at(counts, parent[nodes], counts[nodes])

    known = np.zeros(size, bool)
    known[slot[owned]] = True
    facts_of = {"conv": conv[owned], "depth": depth[owned], "n_convs": n_convs}
    found = {"high": table.digests[:, 0], "low": table.digests[:, 1]}
    for name, values in facts_of.items():
        whole = np.zeros(size, np.int64)
        whole[slot[owned]] = values
        found[name] = pa.array(whole, mask=~known)
    above = table.digests[parent]
    for i, name in enumerate(["above_high", "above_low"]):
        found[name] = pa.array(above[:, i], mask=~known | (parent < 0))
    found |= {"n_children": children, "n_leaves": counts[:, 0], "saved": counts[:, 1]}
    return pa.table(found).filter(pa.array(known | (counts != 0).any(axis=1) | (children > 0)))


def _end_hashes(prefixes: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at each node, joined by commas."""
    ends = prefixes.where("ends").groupBy(*DIGEST, F.floor(F.col("conv") / ID_RANGE).alias("part"))
    texts = ends.agg(F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashed = None, None
        for batch in batches:
            done = []
            for high, low, ids in zip(*(batch.column(c).to_pylist() for c in (*DIGEST, "ids"))):
                if node == (high, low):
                    hashed.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, hashed.hexdigest()))
                node, hashed = (high, low), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), names=[*DIGEST, "ends_sha256"])
        if node:
            last = [*node, hashed.hexdigest()]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in last], names=[*DIGEST, "ends_sha256"])

    ordered = texts.repartition(*DIGEST).sortWithinPartitions(*DIGEST, "part")
    return ordered.mapInArrow(run, "high long, low long, ends_sha256 string")


def count_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``conv_id`` is the smallest conversation that starts so, and with ``depth``
    names the node; ``parent_conv_id`` does for the node one turn shorter.
    ``n_convs`` conversations start so, with ``n_children`` different next turns.
    ``n_leaves`` counts the nodes from here on that nothing extends, and
    ``saved_tokens`` the words that need not be processed again if each node
    from here on is processed once.  ``ends_sha256`` fingerprints the
    conversations that consist of just these turns.

    Turns are ordered by number, null first; equal numbers in an order that
    depends on role and text alone.  A null role or text counts as empty, and
    repeated rows are turns of their own.  Rows without a conversation id are left
    out.  ``conversations`` may name more ids, which count even without a turn.
    Other columns are ignored, whatever their names.  A conversation is never
    split, so the longest one must fit a worker's memory (about 200 bytes a turn).
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    content = F.unhex(F.md5(F.concat(F.length(said[0]).cast("string"), F.lit(" "), *said)))
    rows = turns.select(
        F.col(id_column).cast("long").alias("conv"),
        F.col(turn).alias("turn"),
        content.alias("content"),
        F.regexp_count(said[1], F.lit(WORDS)).cast("long").alias("words"),
    )
    if conversations is not None:
        empty = [F.lit(None).cast(rows.schema[name].dataType).alias(name) for name in ("turn", "content", "words")]
        rows = rows.union(conversations.select(F.col(id_column).cast("long"), *empty))
    prefixes = _prefixes(rows.where("conv is not null")).checkpoint()

    nodes = prefixes.groupBy(*DIGEST).agg(
        F.min("conv").alias("conv"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"), F.min("ends").cast("long").alias("childless")
    )
    facts = nodes.drop(*DIGEST)
    shards = prefixes.drop("ends").unionByName(facts, allowMissingColumns=True)
    shards = shards.repartition("conv").sortWithinPartitions("conv", "depth", F.asc_nulls_first("n_convs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            yield from count_shard(shard).to_batches(max_chunksize=10_000)

    known = ["conv", "depth", "n_convs", "above_high", "above_low"]
    summed = ["n_children", "n_leaves", "saved"]
    parts = shards.mapInArrow(run, ", ".join(f"{name} long" for name in (*DIGEST, *known, *summed)))
    # Only one shard knows a node's facts; the others add to its sums.
    counted = parts.groupBy(*DIGEST).agg(*(F.max(c).alias(c) for c in known), *(F.sum(c).alias(c) for c in summed)).checkpoint()

    above = counted.select(F.col("high").alias("above_high"), F.col("low").alias("above_low"), F.col("conv").alias("parent"))
    whole = counted.join(_end_hashes(prefixes), DIGEST, "left").join(above, ["above_high", "above_low"], "left")
    return whole.select(
        F.col("conv").alias(id_column),
        "depth",
        F.col("parent").alias(f"parent_{id_column}"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"),
    )
