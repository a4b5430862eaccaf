"""Judge URLs by host and path rules.

A rule names a host (and with it all subdomains) and the start of a path. Each URL is expanded
into the host suffixes and path prefixes that rules of the list can have; the expressions meet
the rules in an equi-join on a short hash prefix, and the full digests confirm a match. The
longest matching rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sediment.operators.joins import broadcast_if_small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hexadecimal digits of a digest that the join compares first.
SHORT = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (``A-Z`` lower-cased) and path of a URL; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.substring(url, at + 3, F.length(url))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    known = url.isNotNull() & (at > 0)
    return (F.when(known, F.translate(host, UPPER, LOWER)).otherwise(""),
            F.when(known, path).otherwise(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for its ``url`` column.

    ``rules`` has (host, path, verdict). The longest rule that fits wins; of equally long ones
    the one with the longer host, then ``block``. A URL that no rule fits, a null URL or one
    without ``://`` gets a null ``rule`` and the ``default`` verdict. Columns of ``pages`` with
    the names of results are replaced; repeated rows are kept.
    """
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("r_host"),
                         F.col("path").alias("r_path"), F.col("verdict").alias("r_verdict"))
    # The shapes that rules have: labels in the host and length of the path.
    shapes = [tuple(r) for r in rules.select(
        F.size(F.split("r_host", r"\.", -1)), F.length("r_path")).distinct().collect()]
    digests = rules.withColumn("r_digest", _digest(F.col("r_host"), F.col("r_path"))).withColumn(
        "short", F.substring("r_digest", 1, SHORT))

    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    places = pages.where("host <> ''").select("host", "path").distinct()
    labels = F.size(F.split("host", r"\.", -1))
    expressions = [
        F.when((labels >= n) & (F.length("path") >= k),
               F.struct(F.substring_index("host", ".", -n).alias("h"),
                        F.substring("path", 1, k).alias("p")))
        for n, k in sorted(shapes)]
    expressions = expressions or [F.lit(None).cast("struct<h:string,p:string>")]
    found = (places.withColumn("e", F.explode(F.array_compact(F.array(*expressions))))
             .withColumn("digest", _digest(F.col("e.h"), F.col("e.p")))
             .withColumn("short", F.substring("digest", 1, SHORT))
             .join(broadcast_if_small(digests), "short").where("digest = r_digest"))
    best = found.groupBy(F.col("host").alias("__host"), F.col("path").alias("__path")).agg(
        F.max(F.struct(F.length(F.concat("r_host", "r_path")), F.length("r_host"),
                       (F.col("r_verdict") == "block"), F.concat("r_host", "r_path").alias("rule"),
                       F.col("r_verdict").alias("verdict"))).alias("__best"))
    return (pages.join(best, (F.col("host") == F.col("__host")) & (F.col("path") == F.col("__path")),
                       "left")
            .withColumns({"rule": F.col("__best.rule"),
                          "verdict": F.coalesce("__best.verdict", F.lit(default))})
            .drop("__host", "__path", "__best"))


def rule_list(spark, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """A rule table from (host, path, verdict) tuples."""
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")
