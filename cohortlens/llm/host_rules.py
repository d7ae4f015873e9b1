"""Quality rules for documents, with verdicts on the hosts they come from.

Every text is measured inside its own row.  The share of a host's documents
that break a rule says more about a small host when it is pulled towards what
hosts are like in general, so each rate is shrunk by a beta prior fitted to all
hosts; a host whose shrunk rate is high loses all its documents.

Everything is SQL expressions: only one row per host leaves the map side, so a
host with a third of all documents is no burden.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8  # words in a window that may repeat
FEWEST_WORDS = 20
MOST_REPEATED = 30  # percent of words inside repeated windows
MOST_SYMBOLS = 10  # symbols per 100 characters of words
MOST_DUPLICATE_LINES = 30  # per 100 words
MOST_FAILURES = 0.8  # shrunk share of failing documents at which a host is rejected
BROADCAST_BYTES = 32 * 2**20  # of rejected hosts' names
HOST_RULES = ("few_words", "repeated_words", "symbols", "duplicate_lines")

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "[^#*$%&|<>]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that the text holds twice or more.

    Windows are compared by 64-bit hashes.  They are sorted by hash and
    position, so that equal ones are neighbours; the positions of those are
    sorted again and the lengths of their union added up.
    """

    def covered(windows: Column) -> Column:
        same = lambda i, j: F.get(windows, i)["hash"] == F.get(windows, j)["hash"]
        repeats = F.filter(
            F.transform(
                windows,
                lambda w, i: F.when(
                    F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)), w["at"]
                ),
            ),
            lambda at: at.isNotNull(),
        )
        start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            F.array_sort(repeats),
            start,
            lambda seen, at: F.struct(
                (seen["words"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("words"), at.alias("last")
            ),
            lambda seen: seen["words"],
        )

    def of_hashes(hashes: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW),
            lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))),
        )
        ordered = lambda keys: F.array_sort(
            F.transform(keys, lambda key, i: F.struct(key.alias("hash"), i.alias("at")))
        )
        return F.when(F.size(hashes) < WINDOW, F.lit(0).cast("long")).otherwise(
            let(
                windows,
                lambda keys: F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0).cast("long")).otherwise(
                    let(ordered(keys), covered)
                ),
            )
        )

    return let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def measures(text: Column) -> Column:
    """A struct of counts for one text: words, their characters, symbols, repeated lines and words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(
        F.filter(F.split(text, SPACE + "+"), lambda w: w != ""),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        ),
    )
    n_symbols = F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long")
    n_dup_lines = let(lines, lambda ls: (F.size(ls) - F.size(F.array_distinct(ls))).cast("long"))
    return let(
        of_words,
        lambda m: F.struct(
            m["n_words"].alias("n_words"),
            m["word_chars"].alias("word_chars"),
            n_symbols.alias("n_symbols"),
            n_dup_lines.alias("n_dup_lines"),
            m["n_repeat_words"].alias("n_repeat_words"),
        ),
    )


def failures(m: Column) -> dict[str, Column]:
    """The rules a document breaks, from its ``measures``."""
    return {
        "few_words": m["n_words"] < FEWEST_WORDS,
        "repeated_words": 100 * m["n_repeat_words"] > MOST_REPEATED * m["n_words"],
        "symbols": 100 * m["n_symbols"] > MOST_SYMBOLS * m["word_chars"],
        "duplicate_lines": 100 * m["n_dup_lines"] > MOST_DUPLICATE_LINES * m["n_words"],
    }


def own_failure(m: Column) -> Column:
    """Whether a document is rejected for its own text."""
    broken = failures(m)
    return broken["few_words"] | broken["repeated_words"]


def host_verdicts(flagged: DataFrame) -> DataFrame:
    """One row per host: ``host``, ``documents``, each rule's shrunk failure rate and ``host_rejected``.

    ``flagged`` has ``host`` and one boolean per rule.  For each rule a beta
    distribution is fitted to the hosts' rates by their mean and variance; a
    host with few documents stays near the mean of all.  If all hosts fail
    alike, or there is only one, the prior weighs as much as one document.
    """
    hosts = (
        flagged.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("documents"), *(F.count_if(rule).alias(rule) for rule in HOST_RULES))
    )
    prior = hosts.agg(
        *(
            F.struct(
                F.avg(F.col(rule) / F.col("documents")).alias("mean"),
                F.var_samp(F.col(rule) / F.col("documents")).alias("variance"),
            ).alias(f"{rule}_prior")
            for rule in HOST_RULES
        )
    )

    def rate(rule: str) -> Column:
        mean, variance = F.col(f"{rule}_prior.mean"), F.col(f"{rule}_prior.variance")
        weight = F.when(variance > 0, F.greatest(mean * (1 - mean) / variance - 1, F.lit(1.0))).otherwise(1.0)
        return (F.col(rule) + mean * weight) / (F.col("documents") + weight)

    # The prior is one row.
    rated = hosts.join(F.broadcast(prior)).select(
        "host", "documents", *(rate(rule).alias(f"{rule}_rate") for rule in HOST_RULES)
    )
    worst = F.greatest(*(F.col(f"{rule}_rate") for rule in HOST_RULES))
    return rated.withColumn("host_rejected", worst > MOST_FAILURES)


def _measured(docs: DataFrame, keep: list[Column], host: str, text: str) -> DataFrame:
    """``keep``, the host and ``m``, the measures, as a plain table without the text."""
    return docs.select(*keep, F.col(host).alias("host"), measures(F.col(text)).alias("m"))


def judge(docs: DataFrame, id_column: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Measures and verdicts per document, one row per input row.

    ``base_failed`` is the document's own failure (too few words, or too many
    repeated ones); ``kept`` also needs a host that is not rejected.  A null
    text has no words and fails.  A document without a host is judged by
    itself.  Other columns of ``docs`` are ignored, whatever their names.
    """
    # Measured once; both the hosts' rates and the result read the small table.
    measured = _measured(docs, [F.col(id_column).alias("id")], host, text).checkpoint()
    flagged = measured.select("host", *(broken.alias(rule) for rule, broken in failures(F.col("m")).items()))
    rejected = host_verdicts(flagged).where("host_rejected").select(F.col("host").alias("bad_host"))
    base_failed = own_failure(F.col("m"))
    return measured.join(rejected, F.col("host") == F.col("bad_host"), "left").select(
        F.col("id").alias(id_column),
        "m.*",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("bad_host").isNull()).alias("kept"),
    )


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, all columns unchanged.

    Hosts are judged in a first pass, which returns a row per host, and the
    second pass filters.
    """
    flags = _measured(docs, [], host, text)
    flags = flags.select("host", *(broken.alias(rule) for rule, broken in failures(F.col("m")).items()))
    rejected = host_verdicts(flags).where("host_rejected").select(F.col("host").alias("__bad_host")).checkpoint()
    # Few rejected hosts go to the texts; for many, the texts are shuffled to them.
    if (rejected.agg(F.sum(F.octet_length("__bad_host") + 16)).first()[0] or 0) <= BROADCAST_BYTES:
        rejected = F.broadcast(rejected)
    good = docs.where(let(measures(F.col(text)), lambda m: ~own_failure(m)))
    return good.join(rejected, F.col(host) == F.col("__bad_host"), "left_anti")
