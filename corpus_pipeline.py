"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, data_dir) and returns a table; all but the last keep
the columns of ``documents``.  ``run`` writes every stage's result as Parquet in the
shared checkpoint folder and reads it back as the next stage's input.

Null texts count as empty.  Rows with the same doc_id and text are one document: the
stages for exact copies and for the source mix turn them into one row before they go on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm import bpe, exact_dedup, language, mixing, near_dedup
from metricwatch.llm.tables import corpus_table, run_folder, stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: without a letter, or with nothing that the labelled ones have."""
    model = language.train(docs)
    found = language.predict(spark, model, F.col("text"))
    return docs.where(found["known"] if model.languages else F.coalesce(found["lang"], F.lit("")) != language.UNDETERMINED)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every text."""
    keyed = docs.withColumn("row_key", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    copies = exact_dedup.exact_copies(keyed, id_col="row_key")
    kept = copies.where("kept").select(F.col("id").alias("kept_key"))
    return (keyed.join(kept, keyed["row_key"] == kept["kept_key"], "left_semi")
            .dropDuplicates(["row_key"]).select(*docs.columns))


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near copies (five-word shingles, 80% similarity)."""
    dropped = near_dedup.near_copies(docs).where("id != component").select(F.col("id").alias("dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares of the words."""
    keyed = docs.withColumn("row_key", F.concat_ws("-", "doc_id", F.xxhash64("text")))
    taken = (mixing.mix(keyed, id_col="row_key").groupBy(F.col("id").alias("taken_key"))
             .agg(F.sum("copies").alias("times_taken")).where("times_taken > 0"))
    once = keyed.join(taken, keyed["row_key"] == taken["taken_key"]).dropDuplicates(["row_key"])
    return (once.withColumn("time_taken", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times_taken"))))
            .select(*docs.columns))


def tokenised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit) and whether they decode to its text."""
    tokenizer = bpe.read_tokenizer()
    both = docs.select("doc_id", "lang", "source", "text", bpe.round_trip(spark, F.col("text"), tokenizer).alias("found"))
    return both.select("doc_id", "lang", "source", "text", "found.*").select(
        "doc_id", "lang", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("source mix", weighted_mix),
    ("tokens", tokenised),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = corpus_table(spark, data_dir, "documents"), run_folder(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), os.path.join(folder, f"stage-{i}"))
    return docs
