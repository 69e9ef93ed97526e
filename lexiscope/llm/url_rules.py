"""URL filter: allow and block rules on a host and a path prefix, found by joins on digests.

Each distinct URL is expanded into every pair of a host suffix and a path prefix that has the shape of
some rule. The pairs meet the rules on a short prefix of their digest; the full digest then confirms the
match, and the longest rule wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiscope.llm.corpus import lower_ascii, table

#: (host, path, verdict). A rule holds for its host and all subdomains, and for paths that start with its path.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Hex digits of a digest on which URLs and rules are joined before the full digests are compared.
SHORT = 8


def rules_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def url_parts(url):
    """(host, path) of a URL column: host in lower case, both empty without '://' or a URL."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (lower_ascii(F.coalesce(F.regexp_extract(rest, r"^[^/?#]*", 0), F.lit(""))),
            F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")))


def _labels(host):
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per row of pages(page_id, url, ...): page_id, host, path, rule, verdict.

    rule is the longest one that fits (of equal length, the one with the longer host, then a block);
    without one it is null and the verdict is the default. Null URLs and URLs without '://' have an
    empty host and path and fit no rule. Rules with a null are ignored.
    """
    rules = rules.select("host", "path", "verdict").dropna().distinct()
    # distinct label counts and path lengths: a few small numbers, whatever the number of rules
    shapes = [(r[0], r[1]) for r in rules.select(_labels(F.col("host")), F.length("path")).distinct().collect()]
    host, path = url_parts(F.col("url"))
    urls = pages.select("url").where(F.col("url").isNotNull()).distinct().select("url", host.alias("host"), path.alias("path"))
    pairs = F.array(*[
        F.when((_labels(F.col("host")) >= n) & (F.length("path") >= k),
               F.concat(F.substring_index("host", ".", -n), F.left(F.col("path"), F.lit(k))))
        for n, k in shapes]) if shapes else F.array().cast("array<string>")
    expanded = (urls.select("url", F.explode(F.array_compact(pairs)).alias("pair"))
                .select("url", F.sha2("pair", 256).alias("digest")).withColumn("short", F.left("digest", F.lit(SHORT))))
    known = rules.select(F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_length")) \
        .withColumn("full", F.sha2("rule", 256)).withColumn("short", F.left("full", F.lit(SHORT)))
    fits = expanded.join(known, "short").where(F.col("digest") == F.col("full"))
    best = fits.groupBy("url").agg(F.max(F.struct(
        F.length("rule").alias("length"), "host_length", (F.col("verdict") == "block").alias("blocks"), "rule",
        "verdict")).alias("best"))
    return (pages.select("page_id", "url", host.alias("host"), path.alias("path")).join(best, "url", "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def judge_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    return judge_urls(table(spark, data_dir, "pages"), rules_table(spark))
