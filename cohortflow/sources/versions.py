"""Versioned Parquet tables. Each change adds a version, so readers never see a partial write."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortflow.sources import files


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as ``<root>/version=<n>`` directories, each committed by a ``_SUCCESS`` file.

    Concurrent writers are not supported. Old versions are kept as history; expire them with the
    storage layer's retention policy. With ``partition_by``, versions must be read one at a time.
    """

    spark: SparkSession
    root: str
    partition_by: tuple[str, ...] = ()

    def versions(self, before: int | None = None) -> list[int]:
        """List committed versions in ascending order, optionally only those below ``before``."""
        success_markers = files.glob_entries(
            self.spark, self.root, "version=*/_SUCCESS"
        )
        committed_versions = (
            int(marker.path.split("/")[-2].removeprefix("version="))
            for marker in success_markers
        )
        return sorted(
            version
            for version in committed_versions
            if before is None or version < before
        )

    def write(self, df: DataFrame, version: int) -> None:
        """Write a version, overwriting any previous attempt at the same version."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").partitionBy(*self.partition_by).parquet(
            self._path(version)
        )

    def append(self, df: DataFrame) -> int:
        """Write the next version and return its number."""
        version = max(self.versions(), default=-1) + 1
        self.write(df, version)
        return version

    def read(self, versions: Sequence[int], like: DataFrame | None = None) -> DataFrame:
        """Read the union of the given versions.

        ``like`` supplies the schema, which avoids a footer read and allows an empty ``versions``
        to return an empty DataFrame.
        """
        if like is None and not versions:
            raise FileNotFoundError(f"{self.root} holds no complete version")
        reader = (
            self.spark.read if like is None else self.spark.read.schema(like.schema)
        )
        return reader.parquet(
            *(files.literal(self._path(version)) for version in versions)
        )

    def latest(
        self, before: int | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest committed version, optionally the latest below ``before``."""
        # Fast path: streaming jobs request the previous batch, so skip listing every version.
        if before is not None and files.exists(
            self.spark, f"{self._path(before - 1)}/_SUCCESS"
        ):
            return self.read([before - 1], like)
        return self.read(self.versions(before)[-1:], like)

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version}"
