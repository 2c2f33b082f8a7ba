"""Tables that are replaced as a whole without a moment of loss.

Such a table is a folder of versions.  A replacement is written beside the
current version, and readers move to it once it is complete, so a write that
fails partway leaves the old rows in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Versions that a running writer keeps, so that readers can finish with an older one.
KEPT = 3
_PREFIX = "version="


def locate(spark: SparkSession, path: str):
    """(Hadoop file system, path) of a path on any storage the cluster reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


class VersionedTable:
    """A table under `path` that `replace` writes anew and `read` returns whole."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._written: list[int] = []

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_PREFIX}{version:09d}"

    def _versions(self) -> list[int]:
        """All versions, complete or not, oldest first."""
        files, folder = locate(self.spark, self.path)
        if not files.exists(folder):
            return []
        names = [entry.getPath().getName() for entry in files.listStatus(folder)]
        return sorted(int(n[len(_PREFIX):]) for n in names if n.startswith(_PREFIX))

    def current(self) -> int | None:
        """The newest complete version, or None."""
        for version in reversed(self._versions()):
            files, marker = locate(self.spark, self._folder(version) + "/_SUCCESS")
            if files.exists(marker):
                return version
        return None

    def read(self) -> DataFrame:
        """The newest complete version."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no complete version of a table under {self.path}")
        return self.spark.read.parquet(self._folder(version))

    def replace(self, df: DataFrame) -> None:
        """Write `df` as the next version.

        Of the versions that this object wrote, all but the last few are
        removed; those of other runs stay.
        """
        version = max(self._versions(), default=0) + 1
        df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(self._folder(version))
        self._written.append(version)
        while len(self._written) > KEPT:
            files, old = locate(self.spark, self._folder(self._written.pop(0)))
            files.delete(old, True)
