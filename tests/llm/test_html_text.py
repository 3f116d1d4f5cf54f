import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricwatch.llm import html_text

# Made-up pages: an article of four paragraphs among the usual surroundings.
STORY = "<h1>Title</h1>" + "<p>Plain words of the story go on and on in this paragraph.</p>" * 4
LINKS = "<ul>" + "<li><a href='x'>Elsewhere</a></li>" * 6 + "</ul>"
BEFORE = f"<nav>{LINKS}</nav>"
AFTER = f'<div class="sidebar"><h3>Elsewhere</h3><p>Elsewhere too</p>{LINKS}</div><footer><p>Elsewhere 2020</p></footer>'
COMMENTS = '<div class="comments">' + '<article class="comment"><p>Elsewhere a reader says a lot.</p></article>' * 20 + "</div>"


def pages():
    yield f"<body>{BEFORE}<div>{STORY}</div>{AFTER}"
    for name in ("has-sidebar", "header-fixed", "comments-open"):
        yield f'<body class="{name}">{BEFORE}<article>{STORY}</article>{AFTER}'
        yield f'<body class="{name}">{BEFORE}<article>{STORY}</article>{COMMENTS}{AFTER}'
        yield f'<body class="{name}">{BEFORE}<div class="text">{STORY}</div>{AFTER}'
    yield f'<body>{BEFORE}<article class="post share-enabled">{STORY}</article>{AFTER}'
    yield f'<body>{BEFORE}<div class="elementor-widget">{STORY}</div>{AFTER}'
    yield f'<body>{BEFORE}<article>{STORY.replace("<p>", "<div class=widget><p>").replace("</p>", "</p></div>")}</article>{AFTER}'
    yield f'<body><form id="page-form">{BEFORE}<div>{STORY}</div>{AFTER}</form>'


@pytest.fixture(scope="module")
def trees(spark):
    plain = [(f"<body>{BEFORE}<article>{STORY}</article>{AFTER}",)] * 20
    return html_text.train(spark.createDataFrame(plain, "html string"))


def test_wrappers_named_like_surroundings_keep_their_text(spark, trees):
    table = spark.createDataFrame([(i, page) for i, page in enumerate(pages())], "id int, html string")
    found = table.select("id", html_text.main_text(spark, trees, F.col("html")).alias("text")).orderBy("id").collect()
    story = " ".join(["Title"] + ["Plain words of the story go on and on in this paragraph."] * 4)
    assert [r["text"] for r in found] == [story] * len(found)


def test_copies_of_a_page_are_learned_from_once(spark, monkeypatch):
    copies = [(f"<article>{STORY}</article>",)] * 50
    sizes = []
    monkeypatch.setattr(html_text.boosting, "fit", lambda x, y: sizes.append(len(x)))
    for rows in (copies[:1], copies):
        html_text.train(spark.createDataFrame(rows, "html string"), sample_pages=100)
    assert sizes[0] == sizes[1]


def whole_text(page):
    """Text of all elements, whatever they are."""
    return html_text.parse(page).text(np.ones(len(html_text.parse(page).parent)))


@pytest.mark.parametrize("page, text", [
    ("<article><h1>T</h1><p data-x=it's>First text.</p><p>Then more text, it's fine.</p></article>",
     "T First text. Then more text, it's fine."),
    ('<p title="a"">One', "One"), ("<a href=x?a=\"b>c\">d", 'c">d'), ("<p title='a > b' class = \"x>\">One</p>", "One"),
    ("<p>For <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> it holds", "For x=2 it holds"),
    ("a < b &amp; c <!-- no --> d <!doctype x> e </3> f <", "a < b & c d e f <"), ("", ""), ("<svg>a<p>b", "a b"),
    ("<p>one<table><tr><td>two<p>three<td>four</table>five", "one two three four five"), ("text <b unfinished", "text")])
def test_texts_of_odd_markup(page, text):
    assert whole_text(page) == text


@pytest.mark.parametrize("part", ["<a ", "<div>", "<p><table><div>", "<svg>", "<li>", "<p a='", '<b c="d', "<!", "</p", "<i>", "&amp"])
def test_time_grows_with_the_length_of_a_page(part):
    def seconds(size):
        start = time.process_time()
        html_text.parse(part * (size // len(part))).features()
        return time.process_time() - start
    seconds(10_000)
    short, long = min(seconds(100_000) for _ in range(3)), min(seconds(400_000) for _ in range(2))
    assert long < 8 * short + 0.1


def test_null_empty_and_long_pages(spark, trees):
    rows = [(1, None), (2, ""), (3, "<nav>Menu</nav>"), (4, "<article>" + "<p>Many words in a row.</p>" * 20_000 + "</article>")]
    table = spark.createDataFrame(rows, "id int, html string")
    found = {r["id"]: r["text"] for r in table.select("id", html_text.main_text(spark, trees, F.col("html")).alias("text")).collect()}
    assert found[1] == found[2] == "" and found[4] == " ".join(["Many words in a row."] * 20_000)
