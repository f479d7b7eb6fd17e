"""Allow or block URLs using a rule table of any size.

Each URL is expanded into lookup keys made of a host suffix and a path prefix. These are equi-joined
to the rules on the first four bytes of their SHA-256, and the full digest then verifies each match.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators.columns import with_columns_evaluated_once
from isotherm.operators.joins import null_safe_join

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = ("verdict", "host", "path")

_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict")
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of (verdict, host, path) tuples."""
    schema = pa.schema([(name, pa.string()) for name in RULE_COLUMNS])
    rows = [dict(zip(RULE_COLUMNS, rule)) for rule in rules]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def apply_url_rules(
    df: DataFrame, rules_df: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and ``verdict`` to rows with a ``url``.

    ``rules_df`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence; ties
    are broken by longest host, then block over allow. If no rule matches, ``rule`` is null and the
    verdict is ``default``. Rules with a null host or verdict are ignored; a null path means empty.

    The host is the text from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    Each input row produces one output row, including duplicates. Existing columns with any of the
    four output names are replaced.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError("default must be allow or block, and prefix_bytes from 1 to 7")
    passthrough_cols = [
        name for name in df.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    url = F.coalesce(F.col("url"), F.lit(""))
    parsed_df = df.select(
        F.struct(
            *("`" + name.replace("`", "``") + "`" for name in passthrough_cols)
        ).alias("row"),
        _ascii_lower(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
    )
    verdicts_df = _find_best_matching_rules(
        parsed_df.select("host", "path").distinct(), rules_df, prefix_bytes
    )
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    return null_safe_join(parsed_df, verdicts_df, ["host", "path"]).select(
        "row.*", *_OUTPUT_COLUMNS[:3], verdict
    )


def _find_best_matching_rules(
    urls_df: DataFrame, rules_df: DataFrame, prefix_bytes: int
) -> DataFrame:
    def hash_prefix(digest_col: str) -> Column:
        return F.conv(F.substring(digest_col, 1, 2 * prefix_bytes), 16, 10).cast("long")

    rules_df = _hash_rules(rules_df)
    max_labels, max_path_depth = rules_df.agg(F.max("labels"), F.max("folders")).first()
    lookup_keys_df = _generate_lookup_keys(
        urls_df, max_labels or 1, max_path_depth or 0
    )
    # Use startswith: with an equality, Spark would make the full digest a second, wide join key.
    digests_match = F.col("digest").startswith(F.col("rule_digest"))
    matches_df = lookup_keys_df.join(
        rules_df, hash_prefix("digest") == hash_prefix("rule_digest")
    ).filter(digests_match & F.col("path").startswith(F.col("rule_path")))
    precedence = F.struct(F.length("rule"), -F.length("rule_path"), "verdict", "rule")
    best_match_df = matches_df.groupBy("host", "path").agg(
        F.max(precedence).alias("best")
    )
    return best_match_df.select("host", "path", "best.rule", "best.verdict")


def _hash_rules(rules_df: DataFrame) -> DataFrame:
    """Key each rule by the hash of its host and its path up to the last slash."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    path_depth = _count_occurrences(path, "/")
    verdict_error = F.raise_error(
        F.concat(F.lit("a rule must allow or block, not "), "verdict")
    )
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict")).otherwise(
        verdict_error
    )
    non_null_df = rules_df.select(*RULE_COLUMNS).dropna(subset=["verdict", "host"])
    return non_null_df.select(
        verdict.alias("verdict"),
        F.concat(host, path).alias("rule"),
        path.alias("rule_path"),
        _hash_host_path(host, _path_prefix(path, path_depth)).alias("rule_digest"),
        (_count_occurrences(host, ".") + 1).alias("labels"),
        path_depth.alias("folders"),
    ).distinct()


def _generate_lookup_keys(
    urls_df: DataFrame, max_labels: int, max_path_depth: int
) -> DataFrame:
    """Hash every (host suffix, path prefix) pair of each URL, up to the maximum rule depth."""
    host, path = F.col("host"), F.col("path")
    label_counts = F.sequence(
        F.lit(1), F.least(_count_occurrences(host, ".") + 1, F.lit(max_labels))
    )
    path_depths = F.sequence(
        F.lit(0), F.least(_count_occurrences(path, "/"), F.lit(max_path_depth))
    )
    exploded_df = urls_df.withColumn("n_labels", F.explode(label_counts))
    exploded_df = exploded_df.withColumn("n_folders", F.explode(path_depths))
    host_suffix = F.expr("substring_index(host, '.', -n_labels)")
    digest = _hash_host_path(host_suffix, _path_prefix(path, F.col("n_folders")))
    return with_columns_evaluated_once(exploded_df, {"digest": digest}).select(
        "host", "path", "digest"
    )


def _path_prefix(path: Column, depth: Column) -> Column:
    """Return the path up to and including its first ``depth`` slashes."""
    prefix = F.call_function("substring_index", path, F.lit("/"), depth)
    return F.when(depth > 0, F.concat(prefix, F.lit("/"))).otherwise("")


def _hash_host_path(host: Column, path_prefix: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("?"), path_prefix), 256)


def _count_occurrences(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character)))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
