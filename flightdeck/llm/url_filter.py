"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits of a digest that rules and expressions are joined on before the whole digests are compared.
PREFIX_DIGITS = 8
RULES_SCHEMA = "host string, path string, verdict string"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: Column, path: Column, labels: Column, chars: Column) -> Column:
    """All (host suffix, path prefix) pairs that a rule can name: suffixes at dots, prefixes at slashes and the whole path.

    ``labels`` and ``chars`` are those of the largest rule; longer suffixes
    and prefixes cannot match and are not made, so long URLs stay small.
    """
    parts = F.split(host, r"\.", -1)
    count = F.size(parts)
    suffixes = F.transform(F.sequence(F.lit(1), F.least(count, labels)), lambda n: F.array_join(F.slice(parts, count - n + 1, n), "."))
    near = F.substring(path, 1, chars)
    at_slash = F.filter(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(near))), lambda n: F.substring(near, n, F.lit(1)) == "/")
    prefixes = F.array_union(F.transform(at_slash, lambda n: F.substring(near, F.lit(1), n)), F.array(path))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.struct(s.alias("host"), p.alias("path")))))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit(" "), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    A rule (``host``, ``path``, ``verdict``) covers its host with all
    subdomains, and every path that starts with the rule's if that ends in a
    slash, else the path alone. The longest rule decides, of equally long ones
    that with the longer host, then the blocking one. ``rule`` is its host and
    path; without a rule it is null and the verdict is ``default``. A null URL
    or one without ``://`` has an empty host and path. Rules with a null part
    are left out. Columns of ``pages`` with the new names are replaced.

    Rules are matched once per distinct host and path, so pages of a common
    host add no work, and pages are joined with the outcome at the end.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"]).withColumn("digest", _digest(F.col("host"), F.col("path")))
    largest = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.length("path"))).first()
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    if largest[0] is None:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keyed = rules.select(
        F.substring("digest", 1, PREFIX_DIGITS).alias("short"), F.col("digest").alias("full"),
        F.struct(
            F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"), (F.col("verdict") == "block").alias("blocks"),
            F.concat("host", "path").alias("rule"), F.col("verdict"),
        ).alias("found"),
    )
    expressions = (
        judged.select("host", "path").distinct()
        .withColumn("each", F.explode(_expressions(F.col("host"), F.col("path"), F.lit(largest[0]), F.lit(largest[1]))))
        .withColumn("digest", _digest(F.col("each.host"), F.col("each.path")))
        .withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
    )
    outcome = (
        expressions.join(keyed, "short").where(F.col("digest") == F.col("full"))
        .groupBy("host", "path").agg(F.max("found").alias("_outcome"))
    )
    columns = [F.col(c) for c in judged.columns]
    return judged.join(outcome, ["host", "path"], "left").select(*columns, F.col("_outcome.rule").alias("rule"), F.coalesce("_outcome.verdict", F.lit(default)).alias("verdict"))
