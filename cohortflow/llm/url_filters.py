"""Match URLs against allowlists and blocklists of any size with an equi-join.

A rule is a host and a path prefix. Instead of testing every rule, each URL is expanded into the few
expressions (host suffix, path prefix) that a rule could equal. These are joined to the rules on a
four-byte SHA-256 prefix, and the few candidate matches are verified against the full digest.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.corpus import unpack_row, pack_row
from cohortflow.operators.joins import skew_aware_join
from cohortflow.operators.shaping import create_literal_df
from cohortflow.session import Scratch, materialize

VERDICTS = ("allow", "block")
PREFIX_BYTES = 4
HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(host, path, verdict)`` rules."""
    return create_literal_df(spark, rules, "host string, path string, verdict string")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER_CASE, UPPER_CASE.lower())


def _with_digest(expressions: DataFrame, prefix_bytes: int) -> DataFrame:
    digest = F.sha2(F.concat_ws("#", "host_suffix", "path_prefix"), 256)
    hash_prefix = F.conv(F.substring("digest", 1, 2 * prefix_bytes), 16, 10).cast(
        "long"
    )
    return expressions.withColumn("digest", digest).withColumn(
        "hash_prefix", hash_prefix
    )


def _compile_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Validate, deduplicate and hash the rules. On conflicting verdicts, block takes precedence."""
    verdict = F.col("verdict")
    verdict_error = F.raise_error(
        F.format_string("%s is no verdict: use allow or block", verdict)
    )
    normalized = rules.where(F.col("host") != "").select(
        _ascii_lower(F.col("host")).alias("host_suffix"),
        F.coalesce("path", F.lit("")).alias("path_prefix"),
        F.when(verdict.isin(*VERDICTS), verdict)
        .otherwise(verdict_error)
        .alias("verdict"),
    )
    deduplicated = normalized.groupBy("host_suffix", "path_prefix").agg(
        F.max("verdict").alias("verdict")
    )
    return _with_digest(deduplicated, prefix_bytes)


def _expand_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand each URL into the host suffixes and path prefixes that could match a rule.

    Only label counts, path lengths and last characters that occur in the rules are used. These
    collected sets are bounded by the longest rule and the alphabet, not by the number of rules.
    """
    label_counts, path_lengths, last_chars = rules.select(
        F.collect_set(F.size(F.split("host_suffix", r"\."))),
        F.collect_set(F.length("path_prefix")),
        F.collect_set(F.substring("path_prefix", -1, 1)),
    ).first()
    host = F.col("host")
    path = F.col("path")
    dot = F.lit(".")
    counts_col, lengths_col = (
        F.lit(sorted(sizes)).cast("array<int>")
        for sizes in (label_counts, path_lengths)
    )
    suffixes = F.transform(
        counts_col, lambda n: F.call_function("substring_index", host, dot, -n)
    )
    prefixes = F.transform(lengths_col, lambda length: F.left(path, length))
    candidate_prefixes = F.filter(
        prefixes, lambda prefix: F.substring(prefix, -1, 1).isin(last_chars)
    )
    return urls.withColumn(
        "path_prefix", F.explode(F.array_distinct(candidate_prefixes))
    ).withColumn("host_suffix", F.explode(F.array_distinct(suffixes)))


def _match_rules(urls: DataFrame, rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return ``(host, path, rule, verdict)`` for the URLs that match the materialized ``rules``."""
    expressions = _with_digest(_expand_url_expressions(urls, rules), prefix_bytes)
    candidates = skew_aware_join(
        expressions.select("host", "path", "hash_prefix", "digest"),
        rules.select("hash_prefix"),
        ["hash_prefix"],
        "left_semi",
    )
    matches = skew_aware_join(
        candidates.drop("hash_prefix"), rules.drop("hash_prefix"), ["digest"]
    )
    rule = F.concat("host_suffix", "path_prefix")
    precedence = F.struct(
        F.length(rule), F.length("host_suffix"), rule.alias("rule"), "verdict"
    )
    best_matches = matches.groupBy("host", "path").agg(F.max(precedence).alias("best"))
    return best_matches.select("host", "path", "best.rule", "best.verdict")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule`` and its ``verdict``.

    The host extends from the first ``://`` to a ``/``, ``?``, ``#`` or the end, with ASCII letters
    lowercased; the path continues to a ``?``, ``#`` or the end. A rule ``(host, path, verdict)``
    matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule
    takes precedence, with ties broken by the longer host and then in favour of block. If no rule
    matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or has no ``://`` gets an empty host and path, and matches no rule. A rule
    without a host is ignored, and one without a path matches every path. All rows are preserved,
    including duplicates and URLs of any length. The four columns overwrite any of the same name.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError("default must be allow or block, and prefix_bytes from 1 to 7")
    url = F.coalesce("url", F.lit(""))
    parsed_urls = pages.select(
        pack_row(pages),
        _ascii_lower(F.regexp_extract(url, HOST_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, HOST_PATH_PATTERN, 2).alias("path"),
    )
    with Scratch() as scratch:
        compiled_rules = scratch.keep(_compile_rules(rules, prefix_bytes))
        matches = materialize(
            _match_rules(parsed_urls.drop("row"), compiled_rules, prefix_bytes)
        )
    return unpack_row(
        skew_aware_join(parsed_urls, matches, ["host", "path"], "left"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule"),
        verdict=F.coalesce("verdict", F.lit(default)),
    )
