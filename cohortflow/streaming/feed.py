"""Streaming jobs over the change feed, whose events may be late, out of order or duplicated."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.functions.dates import MICROS_PER_DAY, utc_day
from cohortflow.operators.cleaning import clean_stays, filter_in_custody
from cohortflow.operators.joins import skew_aware_join
from cohortflow.operators.minimums import early_releases
from cohortflow.operators.population import as_population
from cohortflow.operators.updates import (
    is_delete,
    update_precedence,
    get_latest_updates,
    with_custody_offence,
)
from cohortflow.sources.receipts import read_commit_marker, write_commit_marker
from cohortflow.streaming.batches import (
    deduplicate_stream,
    start_foreach_batch,
    use_rocksdb_state_store,
    get_output_table,
)

# The table version that holds the initial state, before the first batch.
INITIAL_BATCH_ID = -1


def _initial_contributions(records: DataFrame) -> DataFrame:
    """Return each original record's population contribution, ranked below any update."""
    grouped_stays = filter_in_custody(clean_stays(records)).groupBy(
        "record_id", "crime_type"
    )
    return grouped_stays.agg(F.count("*").alias("population")).withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp"),
            "update_id": F.lit(None).cast("long"),
            "batch": F.lit(INITIAL_BATCH_ID),
        }
    )


def _batch_contributions(updates: DataFrame, batch_id: int) -> DataFrame:
    """Return each record's population contribution based on its latest update in the batch."""
    population = F.col("crime_type").isNotNull().cast("long").alias("population")
    contributions_df = with_custody_offence(updates).select(
        "record_id", "crime_type", population, "changed_at", "update_id"
    )
    return get_latest_updates(contributions_df).withColumn("batch", F.lit(batch_id))


def _rank_contributions(contributions_df: DataFrame, batch_id: int) -> DataFrame:
    """Flag each record's top-ranked contributions, both ``now`` and ``before`` this batch.

    A record has at most one row per recent batch, plus one initial row per offence.
    """
    record_window = Window.partitionBy("record_id")
    rank = F.struct(update_precedence(), "batch")
    previous_rank = F.when(F.col("batch") < batch_id, rank)
    return contributions_df.withColumns(
        {
            "now": rank == F.max(rank).over(record_window),
            "before": rank.eqNullSafe(F.max(previous_rank).over(record_window)),
        }
    )


def _bucket_column(
    spark: SparkSession, destination: str, buckets: int | None
) -> Column:
    """Return a record's hash bucket in ``holdings``. The bucket count is fixed on the first run."""
    path = f"{destination}/holdings/_layout.json"
    if (layout := read_commit_marker(spark, path)) is None:
        layout = {
            "buckets": buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        }
        write_commit_marker(spark, path, layout)
    return F.pmod(F.xxhash64("record_id"), layout["buckets"]).cast("int")


def _build_population_table(contributions_df: DataFrame) -> DataFrame:
    totals_df = contributions_df.groupBy("crime_type").agg(
        F.sum("population").alias("population")
    )
    return as_population(totals_df.where(F.col("population") > 0)).drop("time_step")


def stream_total_population(
    updates: DataFrame,
    records: DataFrame,
    destination: str,
    interval: str | None = None,
    batches_per_compaction: int = 50,
    buckets: int | None = None,
) -> StreamingQuery:
    """Incrementally maintain ``total_population``, bootstrapped from the batch table ``records``.

    The records are read only on the first run. After that, the narrow ``holdings`` table tracks
    each record's population contribution. It is partitioned into hash ``buckets``, by default one
    per shuffle partition, so a batch reads only affected buckets and shuffles only affected records.
    Each batch writes its own ``holding_changes``, which are periodically compacted into ``holdings``.
    """
    holdings_table, changes_table, population_table = (
        get_output_table(updates.sparkSession, destination, name)
        for name in ("holdings", "holding_changes", "total_population")
    )
    holdings_table = replace(holdings_table, partition_by=("bucket",))
    bucket = _bucket_column(updates.sparkSession, destination, buckets)
    initial_df = (
        _initial_contributions(records)
        .withColumn("bucket", bucket)
        .repartition("bucket")
    )
    if not population_table.versions():
        holdings_table.write(initial_df, INITIAL_BATCH_ID)
        population_table.write(
            _build_population_table(
                holdings_table.read([INITIAL_BATCH_ID], like=initial_df)
            ),
            INITIAL_BATCH_ID,
        )
    population_template_df = _build_population_table(initial_df)
    population_delta = (F.col("now").cast("int") - F.col("before").cast("int")) * F.col(
        "population"
    )

    def apply_updates(batch_df: DataFrame, batch_id: int) -> None:
        changes_table.write(
            _batch_contributions(batch_df, batch_id).withColumn("bucket", bucket),
            batch_id,
        )
        compacted_version = holdings_table.versions(before=batch_id)[-1]
        uncompacted_df = changes_table.read(
            range(compacted_version + 1, batch_id + 1), like=initial_df
        )
        state_df = holdings_table.read(
            [compacted_version], like=initial_df
        ).unionByName(uncompacted_df)

        changes_df = changes_table.read([batch_id], like=initial_df)
        pruned_df = state_df.where(
            F.col("bucket").isin(changes_df.agg(F.collect_set("bucket")).first()[0])
        )
        affected_df = skew_aware_join(
            pruned_df, changes_df.select("record_id"), ["record_id"], "left_semi"
        )
        ranked_df = _rank_contributions(affected_df, batch_id)
        previous_df = population_table.latest(
            before=batch_id, like=population_template_df
        ).select("crime_type", F.col("total_population").alias("population"))
        combined_df = previous_df.unionByName(
            ranked_df.select("crime_type", population_delta.alias("population"))
        )
        population_table.write(_build_population_table(combined_df), batch_id)
        if batch_id - compacted_version >= batches_per_compaction:
            compacted_df = (
                _rank_contributions(state_df, batch_id)
                .where("now")
                .select(state_df.columns)
            )
            holdings_table.write(compacted_df.repartition("bucket"), batch_id)

    return start_foreach_batch(updates, "append", apply_updates, destination, interval)


def stream_daily_updates(
    updates: DataFrame, destination: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_updates``: distinct updates, deletes and late arrivals per UTC change day.

    An update is late if it arrived more than 24 hours after the change.
    """
    table = get_output_table(updates.sparkSession, destination, "daily_updates")
    changed_micros = F.unix_micros("changed_at")
    arrived_micros = F.unix_micros("arrived_at")
    metrics_df = updates.select(
        "update_id",
        utc_day("changed_at").alias("change_day"),
        F.lit(1).cast("long").alias("updates"),
        is_delete().cast("long").alias("deletes"),
        (arrived_micros - changed_micros > MICROS_PER_DAY).cast("long").alias("late"),
    )

    def accumulate_counts(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.drop("update_id")
        combined_df = table.latest(before=batch_id, like=batch_df).unionByName(batch_df)
        sum_aggs = (F.sum(name).alias(name) for name in ("updates", "deletes", "late"))
        table.write(combined_df.groupBy("change_day").agg(*sum_aggs), batch_id)

    deduplicated_df = deduplicate_stream(metrics_df, ["update_id"])
    with use_rocksdb_state_store(updates.sparkSession):
        return start_foreach_batch(
            deduplicated_df, "update", accumulate_counts, destination, interval
        )


def stream_early_releases(
    updates: DataFrame,
    minimums: DataFrame,
    destination: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each release before the offence's mandatory minimum to ``early_releases`` once.

    Each version holds the releases flagged in that batch. Later changes never retract a flag, and
    restarting with a revised lookup does not emit duplicates.
    """
    table = get_output_table(updates.sparkSession, destination, "early_releases")
    early_releases_df = early_releases(
        clean_stays(updates.where(~is_delete())), minimums
    )
    deduplicated_df = deduplicate_stream(
        early_releases_df, ["record_id", "crime_type", "admitted", "end_date"]
    )
    with use_rocksdb_state_store(updates.sparkSession):
        return start_foreach_batch(
            deduplicated_df, "update", table.write, destination, interval
        )
