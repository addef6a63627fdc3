"""Allow and block rules for URLs, found through an index of literal tokens.

A rule is a host with an optional path (``example.com/de/``, which also covers
subdomains) or a pattern in which ``*`` stands for any text. Every text a rule
matches contains the rule's literal tokens, so the rule is filed under the one
that is rarest among the URLs. A URL looks up its own tokens and only the rules
found there run their regular expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.sources.tables import table_path

_ALNUM = "0-9A-Za-z"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a host and path prefix, or any text with ``*`` if ``anywhere``."""
    pattern: str
    verdict: str
    anywhere: bool = False

    def regex(self) -> str:
        """Over host and path for host rules, over the lower-cased URL for the others."""
        if self.anywhere:
            return r"(?s)" + ".*".join(map(_quoted, self.pattern.lower().split("*")))
        return r"^(?:[^/]*\.)?" + _quoted(self.pattern)

    def tokens(self) -> list[str]:
        """Runs of letters and digits that stand alone in every text the rule matches."""
        text = self.pattern.lower()
        found = []
        for m in re.finditer(f"[{_ALNUM}]+", text):
            before = text[m.start() - 1] if m.start() else ("*" if self.anywhere else ".")
            after = text[m.end()] if m.end() < len(text) else "*"
            if "*" not in (before, after):
                found.append(m.group())
        return found


def _quoted(text: str) -> str:
    return re.sub(r"([^0-9A-Za-z/_-])", r"\\\1", text)


#: Host rules of the production list.
HOST_RULES = (
    UrlRule("net/", "block"),
    UrlRule("example.net/en/", "allow"),
    UrlRule("example.com/de/", "block"),
    UrlRule("org/fr/", "allow"),
)

#: Host names of gambling, adult and pharmacy spam, link farms and trackers, at any depth.
PATTERN_RULES = tuple(
    UrlRule(f"{edge}{name}.", "block", anywhere=True)
    for name in ("casino-win", "cheap-pills", "free-bets", "spam-farm", "ads-track", "adult-x")
    for edge in "/.")


def lower_ascii(col: Column) -> Column:
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(urls: DataFrame, rules: tuple[UrlRule, ...], url: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per distinct URL: ``url``, ``host``, ``path``, ``rule``, ``pattern``, ``verdict``.

    The longest host rule that fits decides. Without one, a fitting pattern
    rule does (again the longest, ties by text), and else ``default``. ``rule``
    and ``pattern`` name them and are NULL without. A NULL URL is one of the
    distinct URLs, with an empty host and path. With no rules at all every URL
    gets ``default``.
    """
    spark = urls.sparkSession
    seen = urls.select(F.col(url).alias("url")).distinct().select(
        "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    tokens = F.array_remove(F.split(lower_ascii(F.coalesce(F.col("url"), F.lit(""))), f"[^{_ALNUM}]+"), "")
    if not all(r.tokens() for r in rules):  # such rules are filed under the empty token, which every URL has
        tokens = F.array_append(tokens, F.lit(""))
    by_token = seen.select("url", "host", "path", F.explode(F.array_distinct(tokens)).alias("token"))

    listed = spark.createDataFrame(
        [(r.pattern, r.verdict, r.anywhere, r.regex(), r.tokens() or [""]) for r in rules],
        "rule string, verdict string, anywhere boolean, regex string, tokens array<string>")
    literal = listed.select("*", F.explode("tokens").alias("token")).drop("tokens")
    used = (by_token.join(literal.select("token").distinct(), "token", "left_semi")
            .groupBy("token").agg(F.count("*").alias("uses")))
    index = (literal.join(used, "token", "left")
             .groupBy("rule", "verdict", "anywhere", "regex")
             .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "token")).alias("rarest"))
             .select("rule", F.col("verdict").alias("says"), "anywhere", "regex",
                     F.col("rarest.token").alias("token")))

    text = F.when(F.col("anywhere"), lower_ascii(F.coalesce(F.col("url"), F.lit("")))) \
        .otherwise(F.concat("host", "path"))
    best = F.max(F.struct((~F.col("anywhere")).alias("by_host"), F.length("rule").alias("length"),
                          "rule", "says"))
    fitting = (by_token.join(index, "token").where(F.regexp_like(text, F.col("regex")))
               .groupBy("url").agg(best.alias("best"))
               .select(F.col("url").alias("__url"), "best"))
    return seen.join(fitting, F.col("url").eqNullSafe(F.col("__url")), "left").select(
        "url", "host", "path",
        F.when(F.col("best.by_host"), F.col("best.rule")).alias("rule"),
        F.when(~F.col("best.by_host"), F.col("best.rule")).alias("pattern"),
        F.coalesce("best.says", F.lit(default)).alias("verdict"))


def page_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    judged = judge_urls(pages, HOST_RULES + PATTERN_RULES).withColumnRenamed("url", "__judged")
    return (pages.join(judged, F.col("url").eqNullSafe(F.col("__judged")), "left")
            .select("page_id", "host", "path", "rule", "verdict", "pattern"))
