"""Judge URLs by host and path rules through hashed expressions.

A URL stands for all its expressions: each suffix of its host with as many labels as some rule's host, joined with
each prefix of its path that is as long as some rule's path. Expressions meet the rules on a short prefix of their SHA-256 digest; full digests
confirm a match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Hex digits of a digest on which expressions and rules are joined.
_SHORT = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with _host, _path, _rule and _verdict.

    ``rules`` has host, path (from its ``/`` on) and verdict. A rule fits its host and all hosts below it when the
    URL's path starts with the rule's path. The longest rule wins, block before allow where two are equal. Pages
    without a fitting rule, null and broken URLs included, get the verdict ``otherwise`` and a null rule.
    """
    listed = rules.select(
        F.concat(F.translate("host", _UPPER, _LOWER), F.coalesce("path", F.lit(""))).alias("rule"), "verdict",
        F.length(F.coalesce("path", F.lit(""))).alias("path_length"), F.size(F.split("host", r"\.")).alias("labels")).where("rule IS NOT NULL").withColumn(
        "rule_digest", F.sha2("rule", 256)).withColumn("rule_short", F.substring("rule_digest", 1, _SHORT))
    # Few values: no more than the longest rule has characters.
    lengths = sorted(r[0] for r in listed.select("path_length").distinct().collect())
    depths = sorted(r[0] for r in listed.select("labels").distinct().collect())
    url = F.col(url_col).cast("string")
    judged = pages.withColumns({"_url": url, "_host": url_host(url), "_path": url_path(url)})

    different = judged.select("_url", "_host", "_path").where("_host <> ''").distinct()
    dots = F.length("_host") - F.length(F.replace("_host", F.lit(".")))
    suffixes = F.array_compact(F.array(*(F.when(dots >= n - 1, F.substring_index("_host", ".", -n)) for n in depths)))
    prefixes = F.array_compact(F.array(*(F.when(F.length("_path") >= n, F.substring("_path", 1, n)) for n in lengths)))
    expressions = different.withColumn("_suffix", F.explode(suffixes)).withColumn("_prefix", F.explode(prefixes)).select(
        "_url", F.sha2(F.concat("_suffix", "_prefix"), 256).alias("digest")).withColumn("short", F.substring("digest", 1, _SHORT))
    fitting = expressions.join(listed, F.col("short") == F.col("rule_short")).where("digest = rule_digest")
    best = fitting.groupBy(F.col("_url").alias("_matched")).agg(
        F.max(F.struct(F.length("rule").alias("n"), (F.col("verdict") == "block").alias("b"), "rule", "verdict")).alias("_best"))
    return judged.join(best, F.col("_url") == F.col("_matched"), "left").withColumns({
        "_rule": F.col("_best.rule"), "_verdict": F.coalesce("_best.verdict", F.lit(otherwise))}).drop("_url", "_matched", "_best")
