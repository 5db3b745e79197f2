"""Intermediate results in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from Parquet below `spark.checkpoint.dir`.

    This computes the rows once and cuts their lineage: later steps read files
    that outlive any executor, with known sizes for the choice of joins. Every
    call writes a folder of its own, so later runs never meet older rows.
    """
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class Steps:
    """Stored results between the steps of one job, removed once their last reader is done.

    A job whose steps are larger than its input would otherwise fill the shared
    folder. The shuffle files behind a step go as soon as it is written.
    """

    _CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._paths = spark, {}

    def store(self, frame: DataFrame, name: str) -> DataFrame:
        """The same rows, read back from a new folder as in :func:`stored`."""
        path = self._paths[name] = work_dir(self._spark, name)
        before = self._spark.conf.get(self._CLEANUP, "false")
        self._spark.conf.set(self._CLEANUP, "true")
        try:
            frame.write.parquet(path)
        finally:
            self._spark.conf.set(self._CLEANUP, before)
        return self._spark.read.schema(frame.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Delete the named steps, which this object has written."""
        for name in names:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
