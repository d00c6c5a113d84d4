"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import (
    decontamination,
    jaccard,
    packing,
    quality,
    sharding,
    suffix_dedup,
    surrogates,
    url_filters,
    warc_reader,
    warc_writer,
)
from cohortflow.llm.corpus import read_table
from cohortflow.session import materialize, new_scratch_path

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to shards of at most 32 MiB of text and return their shard assignments."""
    documents = read_table(spark, data_dir, "documents")
    sharded = sharding.write_shards(documents, new_scratch_path(spark, "shards"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return sharded.select(
        "doc_id", "shard", "depth", n_bytes, "shard_bytes", "oversized"
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page's URL. Unmatched URLs are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filters.apply_url_rules(
        pages, url_filters.create_rules_df(spark, URL_RULES)
    ).drop("url")


def chunk_with_checksums(documents: DataFrame) -> DataFrame:
    """Split documents into chunks of at most 2048 tokens, each with the CRC-32 of its ``ids``."""
    columns = (
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
    return packing.tokenize_and_chunk(documents).select(*columns)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into training sequences and return each chunk's position."""
    return packing.pack_pieces(
        chunk_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")
    )


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard.jaccard_join(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes; return removal counts and a hash of the rest."""
    return suffix_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC archives, recomputing each stored payload's size and digest."""
    archive_dir = new_scratch_path(spark, "archives")
    warc_writer.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    pages = warc_reader.extract_captured_pages(
        warc_reader.read_archives(spark, archive_dir)
    )
    return pages.withColumn("sha1", F.sha1("payload")).select(
        "page_id",
        F.coalesce(F.length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(warc_writer.sha1_to_base32("sha1"), "payload_digest").alias(
            "payload_digest"
        ),
        "record_type",
        "refers_to",
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with surrogates and count the replacements."""
    documents = read_table(spark, data_dir, "documents")
    return surrogates.pseudonymize(documents.select("doc_id", "text"))


def _materialize_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(quality.evaluate_rules(read_table(spark, data_dir, "documents")))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and ``kept`` flag for the production policy."""
    results = quality.apply_policy(_materialize_rule_results(spark, data_dir))
    base_failed = (~quality.BASE_POLICY.keeps(F.col("failures"))).alias("base_failed")
    base_metrics = quality.METRIC_COLUMNS[:5]
    other_metrics = quality.METRIC_COLUMNS[5:]
    return results.select(
        "doc_id",
        *base_metrics,
        base_failed,
        "kept",
        "policy",
        "failures",
        "failed_rules",
        *other_metrics
    )


def ablate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per policy and rule, the documents and words recovered by removing that rule."""
    return quality.compute_rule_ablations(_materialize_rule_results(spark, data_dir))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    documents = read_table(spark, data_dir, "documents")
    return decontamination.build_contamination_report(
        documents, read_table(spark, data_dir, "benchmark")
    )
