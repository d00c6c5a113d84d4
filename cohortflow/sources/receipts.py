"""JSON commit markers for writes that Spark cannot commit atomically.

A job invalidates the marker, writes its tables, and then rewrites the marker. Output without a
valid marker is a partial write.
"""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from cohortflow.sources import files


def write_commit_marker(
    spark: SparkSession, path: str, metadata: Mapping[str, object]
) -> None:
    """Mark a write as committed and store its metadata."""
    files.write_line(spark, path, json.dumps(dict(metadata)))


def invalidate_commit_marker(spark: SparkSession, path: str) -> None:
    """Invalidate the commit marker, if it exists."""
    if files.exists(spark, path):
        files.write_line(spark, path, "")


def read_commit_marker(spark: SparkSession, path: str) -> dict | None:
    """Return the marker's metadata, or None if it is missing, invalidated or truncated."""
    if not files.exists(spark, path):
        return None
    try:
        return json.loads(files.read_first_line(spark, path))
    except json.JSONDecodeError:
        return None
