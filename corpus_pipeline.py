"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous
stage and ``sf_dir`` is the directory containing the ``documents`` and ``benchmark`` tables. Every
stage except the last preserves the input schema, including any extra columns.

Every stage drops rows with a null ``doc_id`` and deduplicates by ``doc_id``. Texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import (
    decontamination,
    jaccard,
    packing,
    quality,
    queries,
    surrogates,
)
from cohortflow.llm.corpus import (
    deduplicate_by_id,
    read_table,
    unpack_row,
    pack_row,
    exclude_doc_ids,
)
from cohortflow.session import Scratch, materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the production quality policy. Null and empty texts are dropped as too short."""
    docs = deduplicate_by_id(docs)
    return exclude_doc_ids(
        docs, quality.apply_policy(quality.evaluate_rules(docs)).where("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster. Texts with no words are all kept."""
    docs = deduplicate_by_id(docs)
    clusters_df = jaccard.jaccard_join(docs, width=5, threshold=0.8)
    return exclude_doc_ids(docs, clusters_df.where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    docs = deduplicate_by_id(docs)
    contaminated_df = decontamination.find_leaks(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return exclude_doc_ids(docs, contaminated_df)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified texts."""
    docs = deduplicate_by_id(docs)
    pseudonymized_df = surrogates.pseudonymize(docs.select(pack_row(docs), "text"))
    n_chars = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unpack_row(pseudonymized_df, text=F.col("text"), n_chars=n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token chunk a position in a sequence. A null or empty text yields one token."""
    return packing.pack_pieces(queries.chunk_with_checksums(docs))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with Scratch() as scratch:
        for stage_index, (_, stage) in enumerate(cleaning_stages):
            input_df, docs = docs, scratch.keep(stage(spark, docs, sf_dir))
            if stage_index:
                scratch.release(input_df)
        return materialize(last_stage(spark, docs, sf_dir))
