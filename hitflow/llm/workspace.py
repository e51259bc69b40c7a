"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitflow.config import job_folder


class Workspace:
    """Parquet tables that one job writes, reads again and drops.

    They lie under the shared checkpoint folder, so that lost executors cost
    only the tasks they were running.  `drop` removes tables made through this
    object and nothing else.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = job_folder(spark, name)
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
        """Writes a table and returns it as read back.

        Rows of a megabyte or more go into row groups of a few rows.  Writers and readers hold a whole row
        group, and a writer looks at its size after 100 rows unless told otherwise.
        """
        if name in self._made:
            raise ValueError(f"{name} was already written")
        groups = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1} if large_rows else {}
        df.write.options(compression="zstd", **groups).parquet(self.path(name))
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Removes tables that this object wrote and nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            self._made.remove(name)
            path = jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(conf).delete(path, True)
