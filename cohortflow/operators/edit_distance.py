"""An exact edit-distance join that avoids a cross join.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one intact and near its
original position. Candidate pairs therefore come from an equi-join on segments (Li, Deng, Wang and
Feng, "Pass-Join: A Partition-based Method for Similarity Joins", 2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENT_KEY = ["_length", "_part", "_segment"]


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _segment(text_column: str, num_segments: int, shift: Column | int = 0) -> Column:
    """Extract the substring at segment ``_part`` of a string of ``_length``, offset by ``shift``."""
    start, stop = (
        F.floor(F.col("_length") * (F.col("_part") + boundary) / num_segments).cast(
            "int"
        )
        for boundary in (0, 1)
    )
    return F.when(
        start + shift >= 0, F.substring(text_column, start + shift + 1, stop - start)
    )


def join_within_edits(
    left_df: DataFrame,
    right_df: DataFrame,
    left_column: str,
    right_column: str,
    max_edits: int,
) -> DataFrame:
    """Return distinct row pairs whose strings are at most ``max_edits`` apart, with ``distance``.

    The DataFrames must not share column names. An edit inserts, deletes or replaces a code point.
    """
    num_segments = max_edits + 1
    segment_index = F.col("_part")
    index_df = (
        right_df.withColumn("_length", F.length(right_column))
        .withColumn("_part", _explode_range(0, max_edits))
        .withColumn("_segment", _segment(right_column, num_segments))
    )
    # At least one intact segment has at most `segment_index` edits before it and the rest after it.
    length_diff = F.col("_growth")
    edits_after = max_edits - segment_index
    shifts = _explode_range(
        F.greatest(-segment_index, length_diff - edits_after),
        F.least(segment_index, length_diff + edits_after),
    )
    probes_df = (
        left_df.withColumn("_growth", _explode_range(-max_edits, max_edits))
        .withColumn("_length", F.length(left_column) - length_diff)
        .withColumn("_part", _explode_range(0, max_edits))
        .withColumn("_shift", shifts)
        .withColumn("_segment", _segment(left_column, num_segments, F.col("_shift")))
    )
    distance = F.levenshtein(left_column, right_column, max_edits)
    return (
        probes_df.join(index_df, SEGMENT_KEY)
        .select(*left_df.columns, *right_df.columns, distance.alias("distance"))
        .where(F.col("distance") >= 0)
        .distinct()
    )
