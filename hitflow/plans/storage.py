"""Stored tables on plain Parquet: partition overwrite, merge, clustered writes
and additive schema changes.

Two layouts are used:

* Day-partitioned tables (staging and the facts) are refreshed in place with
  Spark's dynamic partition overwrite: only the partitions present in the new
  rows are replaced, all others are left as they are.
* Merged tables (dimensions, identity tables, profiles) are written as whole
  numbered versions under the table folder.  A version counts only once
  Spark's `_SUCCESS` marker is in it, so a run that stops half-way never
  exposes a partial table, and rerunning the same run completes it.

File-system calls go through Hadoop's FileSystem API, so the same code works
on local disk, HDFS or object stores.  Folders are only ever removed from a
store that this process created (`TableStore.create`).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.config import job_folder

VERSION_PREFIX = "v"


class TableStore:
    """A folder of stored tables (one sub-folder per table)."""

    def __init__(self, spark: SparkSession, root: str, owned: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.owned = owned

    @classmethod
    def create(cls, spark: SparkSession, name: str = "tables") -> "TableStore":
        """A new, empty store under the session's checkpoint folder, owned by this process."""
        return cls(spark, job_folder(spark, name), owned=True)

    # -- file system -----------------------------------------------------------

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists_path(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def _remove(self, path: str) -> None:
        if not self.owned:
            raise PermissionError(f"refusing to delete {path}: the store was not created by this process")
        fs, p = self._fs(path)
        fs.delete(p, True)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- versioned tables ----------------------------------------------------------

    def _versions(self, table: str) -> list[str]:
        names = [d for d in self.list_dirs(self.path(table)) if d.startswith(VERSION_PREFIX)]
        return [d for d in names if self.exists_path(f"{self.path(table)}/{d}/_SUCCESS")]

    def current_version(self, table: str) -> str | None:
        v = self._versions(table)
        return f"{self.path(table)}/{v[-1]}" if v else None

    def write_version(self, table: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Write `df` as the table's next version and return its folder."""
        existing = [d for d in self.list_dirs(self.path(table)) if d.startswith(VERSION_PREFIX)]
        seq = int(existing[-1][len(VERSION_PREFIX) :].split("-")[0]) + 1 if existing else 1
        target = f"{self.path(table)}/{VERSION_PREFIX}{seq:08d}-{uuid.uuid4().hex[:8]}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(target)
        if self.owned:
            for old in self._versions(table)[:-2]:
                self._remove(f"{self.path(table)}/{old}")
        return target

    # -- reading ----------------------------------------------------------------

    def _partitioned(self, table: str) -> bool:
        return any("=" in d for d in self.list_dirs(self.path(table)))

    def has(self, table: str) -> bool:
        return self.current_version(table) is not None or self._partitioned(table)

    def read(self, table: str) -> DataFrame | None:
        """The table's current rows, or None when it was never written."""
        v = self.current_version(table)
        if v is not None:
            return self.spark.read.parquet(v)
        if self._partitioned(table):
            return self.spark.read.option("mergeSchema", "true").parquet(self.path(table))
        return None

    # -- day-partitioned tables ---------------------------------------------------------

    def overwrite_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_col: str,
        cluster_by: Sequence[str] = (),
        tie_breaker: str | None = None,
        clustered: bool = False,
    ) -> None:
        """Replace the partitions present in `df`; leave every other partition.

        `df` may read the partitions that it replaces: they stay until all new files are written.
        """
        write_clustered(df, self.path(table), partition_col, cluster_by, tie_breaker, dynamic=True, clustered=clustered)

    def partition_values(self, table: str, partition_col: str) -> list[str]:
        prefix = f"{partition_col}="
        return [d[len(prefix) :] for d in self.list_dirs(self.path(table)) if d.startswith(prefix)]

    def clear_partitions(self, table: str, partition_col: str, values: Iterable[str]) -> None:
        """Leave stored partitions without rows, as an overwrite with no rows would; works on every store."""
        have = set(self.partition_values(table, partition_col))
        stale = [v for v in values if v in have]
        if stale:
            schema = self.read(table).drop(partition_col).schema
            for v in stale:
                self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{self.path(table)}/{partition_col}={v}")

    def drop_partitions(self, table: str, partition_col: str, values: Iterable[str]) -> list[str]:
        """Remove whole partitions (retention, or partitions left empty)."""
        dropped = []
        have = set(self.partition_values(table, partition_col))
        for v in values:
            if v in have:
                self._remove(f"{self.path(table)}/{partition_col}={v}")
                dropped.append(v)
        return dropped


def write_clustered(
    df: DataFrame,
    path: str,
    partition_col: str,
    cluster_by: Sequence[str] = (),
    tie_breaker: str | None = None,
    dynamic: bool = True,
    clustered: bool = False,
) -> None:
    """Write by day, with rows ordered by their lookup keys inside each day.

    A REBALANCE on (day, first key) hash-distributes rows so that each file
    holds a slice of the key space; adaptive execution splits a skewed
    partition (a crawler visitor with a large share of a day) into several
    tasks and merges small ones, without the extra sampling pass a range
    repartition would run over the whole input.  Rows are then sorted by the
    keys within each task, so Parquet row-group statistics on the keys allow
    skipping.  `tie_breaker` only orders rows further inside a file.  Rows read
    from a table that was written with the same day and keys are `clustered`
    already and are not distributed again.
    """
    lead = [partition_col, *list(cluster_by)[:1]]
    order = [partition_col, *cluster_by] + ([tie_breaker] if tie_breaker else [])
    out = (df if clustered else df.hint("rebalance", *lead)).sortWithinPartitions(*order)
    w = out.write.mode("overwrite").partitionBy(partition_col)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def key_condition(keys: Sequence[str], null_safe: bool, prefix: str = "_k_") -> Column:
    """Equality of `keys` with their `prefix`-renamed copies on the other side."""
    conds = [
        (F.col(k).eqNullSafe(F.col(prefix + k)) if null_safe else F.col(k) == F.col(prefix + k)) for k in keys
    ]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def merge_upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Rows of `target` whose key is not in `source`, plus all of `source`.

    An anti-join followed by a union: matched rows are replaced, new rows are
    inserted and all other rows are kept.
    """
    if target is None:
        return source
    src_keys = source.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    kept = target.join(src_keys, key_condition(keys, null_safe), "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def append_new_columns(target: DataFrame, source: DataFrame) -> DataFrame:
    """Union by name where columns new in `source` read NULL on older rows."""
    return target.unionByName(source, allowMissingColumns=True)
