"""URL filter: allow and block rules matched by hashed host and path expressions.

A rule names a host and a path. It fits that host and its subdomains, for all
paths that start with its own. Each URL is expanded into the suffixes of its host and the
folders that its path lies in, and each pair of these is hashed. Rules are hashed by host and folder too,
and joined on a short prefix of the hash alone. The full digests and the rest
of the path are compared before a match counts, and the longest rule decides.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import pages

#: Verdict, host and path of the standing rules.
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/"))
#: Hexadecimal digits of the digest used as join key.
PREFIX_DIGITS = 8


def rules_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]] = RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text between the host and the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(table: DataFrame, rules: DataFrame, default: str = "allow", digits: int = PREFIX_DIGITS) -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` (null if none fits) and the ``verdict``.

    Rule paths must start with ``/``. Of rules equally long, a blocking one
    decides. URLs without a fitting rule get ``default``; so do null URLs, whose host and path are
    empty. ``digits`` is the length of the join key in hexadecimal digits.
    """
    folder = F.regexp_replace("path", r"[^/]*\z", "")
    keyed = rules.select("verdict", F.col("path").alias("rule_path"), F.concat("host", "path").alias("rule"), F.size(F.split("host", r"\.")).alias("labels"),
                         F.regexp_count("path", F.lit("/")).alias("depth"), F.sha2(F.concat_ws("\n", "host", folder), 256).alias("digest"))
    # longer suffixes and deeper folders than any rule has cannot match
    labels, depth = keyed.agg(F.coalesce(F.max("labels"), F.lit(0)), F.coalesce(F.max("depth"), F.lit(0))).first()
    split = table.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))

    def upto(count: Column, most: int) -> Column:
        return F.explode(F.slice(F.sequence(F.lit(1), F.greatest(F.least(count, F.lit(most)), F.lit(1))), F.lit(1), F.least(count, F.lit(most))))

    expanded = split.select("host", "path").distinct().select("*", upto(F.size(F.split("host", r"\.")), labels).alias("labels")).select(
        "*", upto(F.regexp_count("path", F.lit("/")), depth).alias("depth"))
    own = F.sha2(F.concat_ws("\n", F.expr("substring_index(host, '.', -labels)"), F.concat(F.expr("substring_index(path, '/', depth)"), F.lit("/"))), 256)
    hashed = expanded.select("host", "path", own.alias("own"))
    # comparing the digests as beginnings keeps them out of the join key
    fitting = hashed.join(keyed, (F.left("own", F.lit(digits)) == F.left("digest", F.lit(digits)))
                          & F.startswith("own", "digest") & F.startswith("path", "rule_path"))
    order = F.struct(F.length("rule"), F.col("verdict") == "block", "rule")
    decided = fitting.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), order).alias("best"))
    return split.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the standing rules on every stored page."""
    return judge_urls(pages(spark, root), rules_table(spark))
