"""Where jobs keep the tables they write, and how they commit them.

Output tables live under one root per input dataset.  By default the root is a
folder inside the shared ``spark.checkpoint.dir`` of the session, so every
executor and a restarted driver see the same files; callers may pass their own.

Tables are plain Parquet folders.  A job commits a table by writing a whole
folder (Spark's ``_SUCCESS`` marker ends the commit), so readers never see half
a run:

* partitioned tables are rewritten per partition (dynamic partition overwrite),
  so a rerun replaces the partitions it touches and nothing else;
* versioned tables get a new ``version-NNNNN`` folder per write; older versions
  stay readable;
* tables kept by day (``DayTable``) rewrite only the days that a merge touches;
* append-only tables get one folder per batch, named by a deterministic batch id.
  Committed folders never change: what a later run of the same batch adds goes to
  a further part of the batch.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job state (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs need a shared folder for their tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


# Version of the folder layout below; a new layout gets new folders instead of
# reading state (checkpoints, batches) written by another one.
LAYOUT = "layout-5"


CATALOG = "catalog:"  # starts the name of a dataset that is a catalog database, not a folder


def in_catalog(data_dir: str) -> bool:
    return data_dir.startswith(CATALOG)


def _full_name(spark: SparkSession, data_dir: str) -> str:
    if in_catalog(data_dir):
        return data_dir
    fs, p = _jvm_fs(spark, data_dir)
    return fs.makeQualified(p).toString()


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """A folder for the tables derived from the dataset at ``data_dir``."""
    tag = hashlib.sha1(_full_name(spark, data_dir).encode()).hexdigest()[:12]
    return os.path.join(shared_root(spark), "metricwatch", LAYOUT, tag)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _jvm_fs(spark, path)
    fs.mkdirs(p)


def committed(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _jvm_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; leave the others alone."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all versions of the table at ``path``, in order."""
    return sorted(int(d.removeprefix("version-")) for d in list_dirs(spark, path) if d.startswith("version-"))


def _version_folder(path: str, number: int) -> str:
    return os.path.join(path, f"version-{number:05d}")


def write_version(df: DataFrame, path: str, partition_cols: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next version of the table at ``path``; return its folder."""
    target = _version_folder(path, 1 + max(_versions(df.sparkSession, path), default=0))
    df.write.mode("errorifexists").partitionBy(*partition_cols).parquet(target)
    return target


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version of the table at ``path``."""
    for number in reversed(_versions(spark, path)):
        full = _version_folder(path, number)
        if committed(spark, full):
            return full
    return None


def committed_batches(spark: SparkSession, path: str, batch_id: str | None = None) -> list[str]:
    """Committed folders of an append-only table: all of them, or the parts of one batch."""
    return [os.path.join(path, d) for d in list_dirs(spark, path)
            if d.startswith("batch=") and batch_id in (None, d.removeprefix("batch=").partition(".")[0])
            and committed(spark, os.path.join(path, d))]


def append_part(df: DataFrame, path: str, batch_id: str) -> None:
    """Add ``df`` to the batch as a folder of its own; a batch that has a part gets no empty ones.

    Every part has a name that no other start of the batch can pick, so none replaces another.
    """
    if not committed_batches(df.sparkSession, path, batch_id) or not df.isEmpty():
        df.write.mode("errorifexists").parquet(os.path.join(path, f"batch={batch_id}.{uuid.uuid4().hex}"))


def read_batches(spark: SparkSession, path: str, schema, batch_id: str | None = None) -> DataFrame | None:
    dirs = committed_batches(spark, path, batch_id)
    if not dirs:
        return None
    return spark.read.schema(schema).parquet(*dirs)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


class DayTable:
    """A table kept by the day of its ``bucket``: a merge reads and rewrites only the days that it touches.

    A merge writes those days to a folder of its own, and then a new list that names the folder of every
    day.  The list has one small row for each day.
    """

    LIST = "day date, folder string, batch bigint"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def _listed(self) -> list:
        latest = latest_version(self.spark, os.path.join(self.path, "days"))
        return self.spark.read.schema(self.LIST).parquet(latest).collect() if latest else []

    def last_batch(self) -> int:
        """Number of the last batch merged; -1 before the first."""
        return max((row["batch"] for row in self._listed()), default=-1)

    def read(self, days: Collection[dt.date] | None = None) -> DataFrame:
        """The table's rows, or those of some days."""
        folders = [os.path.join(self.path, "data", row["folder"], f"day={row['day']}")
                   for row in self._listed() if days is None or row["day"] in days]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def merge(self, new: DataFrame, reduce: Callable[[DataFrame], DataFrame], batch: int = 0) -> None:
        """Put ``reduce`` of the new rows and the stored ones in the place of the days that ``new`` has."""
        days = {row["day"] for row in new.select(F.to_date("bucket").alias("day")).distinct().collect()}
        merged = reduce(new.unionByName(self.read(days))).withColumn("day", F.to_date("bucket"))
        folder = uuid.uuid4().hex
        merged.repartition("day", F.pmod(F.xxhash64(*merged.columns), F.lit(8))).write.partitionBy("day").parquet(
            os.path.join(self.path, "data", folder))
        listed = [(row["day"], row["folder"], batch) for row in self._listed() if row["day"] not in days]
        write_version(self.spark.createDataFrame(listed + [(day, folder, batch) for day in days], self.LIST).coalesce(1),
                      os.path.join(self.path, "days"))
