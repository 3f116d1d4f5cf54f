"""Exact de-duplication with an extendible-hash index kept in shared files.

White space runs count as one space.  The index has a 64-bit hash key for every text
and, under each key, the chain of the texts that have it.  Its directory starts with
one bucket and doubles: a bucket with more than ``bucket_rows`` keys splits on the next
bit of the key, others stay.  A bucket is thus a range of keys; one task owns it and
writes it, sorted by key.

A text is sent to the bucket that the directory names for its key, where it joins the
chain unless the chain has a text of the same bytes.  Each task first does so with the
texts that it reads, so a text that fills a third of the table travels once per task.
If a chain ends up with one text, all rows with its key have that text, and lookups
need the key alone.  Longer chains keep their texts, and lookups compare bytes.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.tables import corpus_table, run_folder, stored

BUCKET_ROWS = 1_000_000


def normalised(text: Column) -> Column:
    """``text`` with every run of blanks, tabs and line ends as one space; null counts as empty."""
    # A single space is left alone, so only the other runs cost a replacement.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def directory(keys: DataFrame, bucket_rows: int = BUCKET_ROWS) -> tuple[DataFrame, int]:
    """Directory (cell, bucket, local_depth) of an index over ``keys``, which may repeat, and its global depth.

    A cell is the first ``depth`` bits of a key; a bucket is named by its first cell.
    """
    # Keys are spread evenly; four more bits leave room for the fullest buckets.
    depth = max(0, math.ceil(math.log2(max(1, keys.count() / bucket_rows)))) + 4
    cells = keys.distinct().groupBy(cell_of(F.col("key"), depth).alias("cell")).agg(F.count("*").alias("n"))
    doublings = (cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("local_depth"))
                 .withColumn("prefix", F.expr(f"shiftright(cell, {depth} - local_depth)")))
    fitting = (doublings.groupBy("local_depth", "prefix").agg(F.sum("n").alias("load"))
               .where((F.col("load") <= bucket_rows) | (F.col("local_depth") == depth)))
    settled = (doublings.join(fitting, ["local_depth", "prefix"]).groupBy("cell")
               .agg(F.min("local_depth").alias("local_depth")))
    first_cell = F.expr(f"shiftleft(shiftright(cell, {depth} - local_depth), {depth} - local_depth)")
    return settled.select("cell", first_cell.alias("bucket"), "local_depth"), depth


def cell_of(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth)


def build_index(texts: DataFrame, keys: DataFrame, path: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Write the index of ``texts`` (id, key, body) under ``path``; ``keys`` has the same keys, without the texts.

    One row per key: bucket, key, digests of the texts in its chain, the smallest id and the number
    of rows, and the texts themselves if there are several.
    """
    cells, depth = directory(keys, bucket_rows)
    cells = stored(cells, os.path.join(path, "directory"))
    chains = (texts.withColumn("cell", cell_of(F.col("key"), depth)).join(cells, "cell").groupBy("bucket", "key")
              .agg(F.collect_set("body").alias("chain"), F.min("id").alias("first_id"), F.count("*").alias("rows")))
    entries = chains.select("bucket", "key", F.transform("chain", lambda body: F.sha2(body, 256)).alias("digests"),
                            "first_id", "rows", F.when(F.size("chain") > 1, F.col("chain")).alias("bodies"))
    return stored(entries.repartition("bucket").sortWithinPartitions("bucket", "key"), os.path.join(path, "buckets"))


def look_up(texts: DataFrame, keys: DataFrame, index: DataFrame, path: str) -> DataFrame:
    """For every row of ``keys`` (id, key): id, keep_id, group_size and text_sha256 of its text."""
    alone = index.where("bodies IS NULL").select(
        "key", F.col("first_id").alias("keep_id"), F.col("rows").alias("group_size"),
        F.col("digests")[0].alias("text_sha256"))
    # Hardly any key has two texts.  As a table of its own their list is small, and if it is empty no text is read again.
    shared = stored(index.where("bodies IS NOT NULL").select("key", F.explode("bodies").alias("body")),
                    os.path.join(path, "shared-keys"))
    compared = stored(texts.join(shared, ["key", "body"]).select("id", F.sha2("body", 256).alias("text_sha256")),
                      os.path.join(path, "compared"))
    groups = compared.groupBy("text_sha256").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    columns = ["id", "keep_id", "group_size", "text_sha256"]
    return keys.join(alone, "key").select(columns).unionAll(compared.join(groups, "text_sha256").select(columns))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_rows: int = BUCKET_ROWS,
                 hash_key: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """For every row, which row of the same text stays (the smallest id); empty and null texts are equal.

    Returns id, keep_id, group_size, kept, text_sha256.  Rows that repeat the kept id as well are all
    marked as kept.
    """
    path = run_folder(docs.sparkSession, "exact-copies")
    texts = (docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("body"))
             .withColumn("key", hash_key(F.col("body"))))
    keys = stored(texts.select("id", "key"), os.path.join(path, "keys"))
    found = look_up(texts, keys, build_index(texts, keys.select("key"), path, bucket_rows), path)
    return found.select("id", "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(corpus_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
