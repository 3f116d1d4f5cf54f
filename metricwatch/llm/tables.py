"""Reading the corpus tables and keeping intermediate tables where every executor sees them."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.sources import store


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job``, inside the session's shared checkpoint folder."""
    return os.path.join(store.shared_root(spark), "metricwatch-text", f"{job}-{uuid.uuid4().hex}")


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back: later steps neither repeat its work nor depend on an executor's disk."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def distinct_sample(rows: DataFrame, text_col: str, share: Column) -> DataFrame:
    """About ``share`` of the distinct rows, chosen by a hash of the text; a row with many copies counts once."""
    return rows.where(F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < share * 1_000_000).dropDuplicates()
