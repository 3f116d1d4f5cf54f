from pyspark.sql import functions as F

import corpus_pipeline
from metricwatch.llm import language


def test_unknown_words_are_told_by_their_pieces(spark):
    """Made-up words of two languages; the words asked for are not among those learned."""
    rows = [(f"{a}schtung {b}schkeit", "x") for a in "abcdef" for b in "ghijkl"]
    rows += [(f"{a}zione {b}mento", "y") for a in "abcdef" for b in "ghijkl"]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert all(len(gram) == size for size, grams in model.grams.items() for gram in grams)
    asked = spark.createDataFrame([("zschtung",), ("zmento",), (None,), ("12",)], "text string")
    found = asked.select(language.predict(spark, model, F.col("text"))["lang"].alias("lang")).collect()
    assert [r["lang"] for r in found] == ["x", "y", "und", "und"]


def test_copies_of_a_text_are_learned_from_once(spark):
    """Words that a text has once are too rare to be kept as known words, however many copies it has."""
    rows = [("seldom used", "x")] * 50 + [("often often", "x")]
    assert set(language.train(spark.createDataFrame(rows, "text string, lang string")).words) == {"often"}


def test_texts_in_unknown_letters_are_dropped(spark):
    rows = [(1, "some words", "x"), (2, "autres mots", "y"), (3, "слова", None), (4, "12", None), (5, "words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2, 5]
    unlabelled = docs.where("lang is null")
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, unlabelled, "").collect()) == [3, 5]


def test_a_language_with_few_texts_keeps_its_words(spark, words):
    """20 texts beside 4,000 of another language whose words are all more frequent."""
    rows = [(" ".join(words(60, i, 500)).translate({48 + d: 97 + d for d in range(10)}), "large") for i in range(4000)]
    rows += [(f"pikku sana{'abcdefghij'[i % 10]} pikku talo", "small") for i in range(20)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), max_words=50, max_grams=50)
    assert "pikku" in model.words and len(model.words) <= 100
    asked = spark.createDataFrame([("pikku talo",), ("sanaa",), (rows[0][0],)], "text string")
    found = asked.select(language.predict(spark, model, F.col("text"))["lang"].alias("lang")).collect()
    assert [r["lang"] for r in found] == ["small", "small", "large"]
