"""Verdicts on URLs from site rules and pattern rules, found through rare tokens.

A rule is a regular expression together with the literal tokens that any URL it
fits must hold.  Counting those tokens over all URLs shows which is rarest; the
rule is filed under that one.  A URL's tokens fetch the rules filed under them,
and only these run their expressions, so the work per URL hardly grows with the
number of rules.

Everything is joins and SQL expressions over distinct URLs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_GAP = "[^a-z0-9]+"


class SiteRule(NamedTuple):
    """A verdict on a host and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


class PatternRule(NamedTuple):
    """A verdict on URLs that hold ``words`` next to each other as whole tokens, in the host or the path."""

    words: tuple[str, ...]
    verdict: str

    @property
    def regex(self) -> str:
        return rf"(?s)(^|[^a-z0-9]){'[-._]'.join(map(re.escape, self.words))}([^a-z0-9]|$)"

    @property
    def tokens(self) -> list[str]:
        return list(self.words)


class UrlPattern(NamedTuple):
    """A verdict on URLs whose host and path hold ``text``, in any case.

    ``*`` stands for any characters and ``^`` for one that is no letter or digit,
    or for either end.  A ``|`` at the start or end of the text ties it to that
    end.  A pattern that allows is an exception to those that block.
    """

    text: str
    verdict: str

    @property
    def regex(self) -> str:
        # A line feed parts host and path.
        parts = {"*": ".*", "^": "(?:[^a-z0-9]|^|$)", "/": "\\n?/"}
        body = "".join(parts.get(c, re.escape(c)) for c in self.text.strip("|").lower())
        return f"(?s){'^' * self.text.startswith('|')}{body}{'$' * self.text.endswith('|')}"

    @property
    def tokens(self) -> list[str]:
        """Runs of letters and digits that neither ``*`` nor an open end can extend."""
        text = self.text.lower()
        runs = re.finditer("[a-z0-9]+", text)
        return [run[0] for run in runs if not {text[run.start() - 1 : run.start()], text[run.end() : run.end() + 1]} & {"", "*"}]


SITE_RULES = (
    SiteRule("net", "/", "block"),
    SiteRule("example.net", "/en/", "allow"),
    SiteRule("example.com", "/de/", "block"),
    SiteRule("org", "/fr/", "allow"),
)

# Words that name gambling, pill, advertising, adult and link-farm pages.
PATTERN_RULES = tuple(
    PatternRule(tuple(words.split()), "block")
    for words in (
        "free bets", "sports betting", "casino", "poker", "slots", "cheap pills", "viagra", "online pharmacy",
        "ads track", "ad server", "popunder", "adult", "porn", "xxx", "escort", "spam farm", "link farm",
        "payday loans", "replica watches", "warez", "keygen",
    )
)


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(text: str) -> list[str]:
    return [t for t in re.split(TOKEN_GAP, text.lower()) if t]


def rule_table(like: DataFrame, sites: Iterable[SiteRule], patterns: Iterable[PatternRule | UrlPattern]) -> DataFrame:
    """All rules as rows: ``rule`` (null for patterns), ``verdict``, ``length``, ``regex`` and ``tokens``.

    Expressions run on the host, a line feed and the path.  A site rule's path
    may end inside a token, so only tokens closed by a separator are literal.  A
    rule without a literal token is filed under the empty one, which all URLs hold.
    Site rules outrank patterns, and patterns that allow outrank those that block.
    """
    rows = []
    for site in sites:
        closed = re.sub("[A-Za-z0-9]+$", "", site.path)
        regex = rf"(?s)^([^\n]*\.)?{re.escape(site.host)}\n{re.escape(site.path)}"
        rows.append((site.name, site.verdict, len(site.name), regex, _tokens(site.host) + _tokens(closed)))
    for pattern in patterns:
        rank = 0 if pattern.verdict == "allow" else -1
        rows.append((None, pattern.verdict, rank, pattern.regex, pattern.tokens or [""]))
    schema = "rule string, verdict string, length int, regex string, tokens array<string>"
    return like.sparkSession.createDataFrame(rows, schema)


def judge(
    pages: DataFrame,
    id_column: str = "page_id",
    url: str = "url",
    sites: Iterable[SiteRule] = SITE_RULES,
    patterns: Iterable[PatternRule | UrlPattern] = PATTERN_RULES,
) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for each page, one row per input row.

    The longest site rule that fits decides and is named in ``rule``; without
    one, a pattern may block unless another allows, and all other URLs are allowed.  A null URL
    or one without ``://`` has an empty host and path and is allowed.  Other
    columns of ``pages`` are ignored, whatever their names.
    """
    rules = rule_table(pages, sites, patterns)
    urls = pages.select(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")).distinct()
    target = F.concat_ws("\n", "host", "path")
    tokens = F.array_union(F.split(F.lower(target), TOKEN_GAP), F.array(F.lit("")))
    held = urls.select("host", "path", F.explode(tokens).alias("token"))

    literals = rules.select("regex", F.explode("tokens").alias("token"))
    counts = held.join(literals.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    filed = (
        literals.join(counts, "token", "left")
        .groupBy("regex")
        .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
        .join(rules, "regex")
        .select("token", "regex", "rule", "verdict", "length")
    )

    fits = F.expr("rlike(if(rule is null, lower(concat_ws('\n', host, path)), concat_ws('\n', host, path)), regex)")
    verdicts = (
        held.join(filed, "token")
        .where(fits)
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), F.struct("length", "verdict")).alias("best"))
    )
    return (
        pages.select(F.col(id_column), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
        .join(verdicts, ["host", "path"], "left")
        .select(
            id_column,
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
        )
    )
