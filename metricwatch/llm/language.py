"""Language identification by known words first, character n-grams for the rest.

A word seen in training scores each language by its log frequency there.  An
unseen word backs off: its longest character n-grams that the model knows stand
in for it, and if none is known, the next shorter ones, down to single letters.
A text gets the language with the largest sum over its words.

Training counts words over at most ``texts_per_language`` labelled texts of each
language (chosen by a hash of the text).  Of these it keeps, for each language, the
``max_words`` and, for each length, ``max_grams`` most frequent entries, with their counts
in all languages.  The model's size does not depend on the corpus, and a language with few
texts keeps its words beside one with many.  Prediction reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metricwatch.llm.tables import corpus_table, distinct_sample, run_folder, stored

UNDETERMINED = "und"
LONGEST_GRAM = 4
WORDS = regex.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    """Log frequencies per language: ``words[word]`` and ``grams[n][gram]`` are arrays in the order of ``languages``."""

    languages: list[str]
    words: dict[str, np.ndarray] = field(default_factory=dict)
    grams: dict[int, dict[str, np.ndarray]] = field(default_factory=dict)

    def word_score(self, word: str) -> np.ndarray | None:
        """Score of each language, None if no part of the word is known."""
        known = self.words.get(word)
        if known is not None:
            return known
        padded = f" {word} "
        for n in range(LONGEST_GRAM, 0, -1):
            table = self.grams.get(n, {})
            found = [table[g] for i in range(len(padded) - n + 1) if (g := padded[i:i + n]) in table]
            if found:
                return np.mean(found, axis=0)
        return None


class _Scores(dict):
    """Row number of each word's scores, worked out when a word first comes up; the last column is 1 for known words."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.table = np.zeros((1024, len(model.languages) + 1))

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        found = self.model.word_score(word)
        self.table[row] = 0 if found is None else [*found, 1]
        self[word] = row
        return row


# Distinct words a task remembers before it starts afresh.
REMEMBERED_WORDS = 100_000


def _frequencies(counts: list, languages: list[str]) -> dict[str, np.ndarray]:
    """Smoothed log frequency of each entry in each language, from (entry, language, count) rows."""
    at = {lang: i for i, lang in enumerate(languages)}
    raw: dict[str, np.ndarray] = {}
    for entry, lang, n in counts:
        raw.setdefault(entry, np.full(len(languages), 0.5))[at[lang]] += n
    total = np.sum(list(raw.values()), axis=0) if raw else 1.0
    return {entry: np.log(n / total) for entry, n in raw.items()}


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 4000,
          max_words: int = 15_000, max_grams: int = 6_000) -> LanguageModel:
    """Fit a model on labelled texts; rows without text or language are left out.

    An input without any labelled text gives a model without languages.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([])
    share = F.create_map(*[F.lit(x) for lang in languages
                           for x in (lang, min(1.0, texts_per_language / sizes[lang]))])
    sample = distinct_sample(rows, "text", share[F.col("lang")])
    words = (sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("entry"))
             .where("entry != ''").groupBy("entry", "lang").agg(F.count("*").alias("n")))
    words = stored(words, run_folder(labelled.sparkSession, "language"))

    def most_frequent(counts: DataFrame, limit: int) -> dict[str, np.ndarray]:
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "entry"))
        kept = counts.withColumn("place", place).where(F.col("place") <= limit).select("entry").distinct()
        return _frequencies(counts.join(kept, "entry").select("entry", "lang", "n").collect(), languages)

    padded = F.concat(F.lit(" "), "entry", F.lit(" "))
    grams = {}
    for size in range(1, LONGEST_GRAM + 1):
        starts = F.sequence(F.lit(1), F.length("entry") + 3 - size)
        pieces = F.transform(starts, lambda i: F.substring(padded, i, F.lit(size)))
        counts = (words.where(F.length("entry") + 2 >= size).select("lang", "n", F.explode(pieces).alias("entry"))
                  .where("trim(entry) != ''").groupBy("entry", "lang").agg(F.sum("n").alias("n")))
        grams[size] = most_frequent(counts, max_grams)
    return LanguageModel(languages, most_frequent(words.where("n > 1"), max_words), grams)


def predict(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Column (lang, score, known) for each text.

    A null text or one without letters gets ``und`` and score 0; with a model that
    learned no language, other texts get a null language and score 0.  The score
    is the language's share of the likelihood, from 0 to 1.  ``known`` tells whether
    the model knows any word or n-gram of the text; if not, the language is a guess.
    """
    shared = spark.sparkContext.broadcast((model.languages, model.words, model.grams))

    @F.pandas_udf("lang string, score double, known boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(*shared.value)
        scores = _Scores(model)
        for texts in batches:
            out = []
            for text in texts:
                words = WORDS.findall(text.lower()) if text else []
                if not words or not model.languages:
                    out.append((None if words else UNDETERMINED, 0.0, False))
                    continue
                if len(scores) > REMEMBERED_WORDS:
                    scores = _Scores(model)
                rows = np.fromiter(map(scores.__getitem__, words), dtype=np.int64, count=len(words))
                sums = scores.table[rows].sum(axis=0)
                total, known = sums[:-1], bool(sums[-1] > 0)
                best = int(total.argmax())
                out.append((model.languages[best], 1.0 / float(np.exp(total - total[best]).sum()), known))
            yield pd.DataFrame(out, columns=["lang", "score", "known"])

    return identify(text)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents kept from training."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = corpus_table(spark, data_dir, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        predict(spark, model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
