"""Main text of web pages: boosted trees score the page's elements, a top-down decoding picks them.

Each structural element of a page is described by its tag, the words of its
attributes, the density of text and links below it, its depth and its place among its
siblings.  Boosted trees turn this into log odds that the element belongs to the main
text.  The decoding maximises the sum of the odds under one rule: an element can only be
kept if all its ancestors are.

Words like ``sidebar`` or ``widget`` name a part beside the text, but also wrappers of a
whole page or article.  They are therefore only evidence, given to the trees with the
share of the text that the named element holds.

The trees are trained on the pages themselves.  Pages that mark their main part with
``article`` or ``main`` give labelled elements; for half of these pages the trees do not
see the mark, so they also learn to do without it.  Made-up practice pages, whose main
text is known, add surroundings and wrappers that a site's own pages may lack.  At most
``SAMPLE_PAGES`` pages are used for training; extraction reads all pages whole.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm import boosting
from metricwatch.llm.tables import corpus_table, distinct_sample

SAMPLE_PAGES = 1000

# Comments, tags and declarations.  A quote opens a value only right after "="; elsewhere it is an ordinary character.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""", re.S | re.X)
ATTRIBUTE = re.compile(r"""(class|id|role|aria-label|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is not text of the page.
OPAQUE = {"script", "style", "template", "noscript", "svg", "iframe", "object", "canvas", "title", "textarea", "select",
          "annotation", "annotation-xml", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "math", "menclose", "mfrac", "mi", "mn", "mo", "mover", "mpadded", "mroot", "mrow", "ms", "mspace", "msqrt",
          "mstyle", "msub", "msubsup", "msup", "mtext", "munder", "munderover", "semantics"}
TEXTUAL = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption", "dd", "dt"}
MAIN = {"article", "main"}
BOILERPLATE = {"nav", "header", "footer", "aside", "form", "menu", "button", "dialog", "fieldset"}
# An element of these kinds ends an open one of the kinds named, up to the nearest of the last ones.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
# Words in attributes that name other content than an article, and parts of a layout.
OTHER = {"ad", "ads", "advert", "advertisement", "adverts", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
         "cookie", "cookies", "disqus", "gdpr", "login", "newsletter", "pagination", "popup", "promo", "recommended",
         "related", "replies", "reply", "signup", "sponsor", "sponsored", "subscribe", "subscription"}
LAYOUT = {"banner", "footer", "form", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "notice",
          "search", "share", "sharing", "sidebar", "social", "toolbar", "widget"}
AROUND = OTHER | LAYOUT
WITHIN = {"article", "body", "content", "entry", "main", "post", "story", "text"}
FEATURES = 14
# Marks what surrounds the text of a practice page; no feature depends on it.
BESIDE = "beside"


@dataclass
class Page:
    """Structural elements in page order (parents first) and the text pieces they hold."""

    parent: list[int] = field(default_factory=lambda: [-1])
    tag: list[str] = field(default_factory=lambda: ["html"])
    words: list[set[str]] = field(default_factory=lambda: [set()])
    pieces: list[tuple[int, int, str, bool]] = field(default_factory=list)  # element, block, text, inside a link

    def marks(self, chars: list[int]) -> list[bool]:
        """Elements that mark the main part: the leading one, and others that are not part of its surroundings."""
        marks = [i for i, tag in enumerate(self.tag) if tag in MAIN]
        out = [False] * len(self.tag)
        if marks:
            lead = i = max(marks, key=lambda i: (self.tag[i] == "main", not self.words[i] & AROUND, chars[i]))
            holds_lead = set()
            while i >= 0:
                holds_lead.add(i)
                i = self.parent[i]
            beside = [False] * len(self.tag)
            for i in range(1, len(self.tag)):
                beside[i] = beside[self.parent[i]] or i not in holds_lead and (
                    self.tag[i] in BOILERPLATE or bool(self.words[i] & AROUND))
                out[i] = i == lead or self.tag[i] in MAIN and not beside[i]
        return out

    def features(self, masked: bool = False) -> np.ndarray:
        """One row for each element; ``masked`` hides which elements mark the main part."""
        n = len(self.parent)
        chars, linked, tags = [0] * n, [0] * n, [1] * n
        for i, _, text, link in self.pieces:
            chars[i] += len(text)
            linked[i] += len(text) * link
        own = chars[:]
        for i in range(n - 1, 0, -1):
            p = self.parent[i]
            chars[p] += chars[i]
            linked[p] += linked[i]
            tags[p] += tags[i]
        main = [False] * n if masked else self.marks(chars)
        holds_main = main[:]
        for i in range(n - 1, 0, -1):
            holds_main[self.parent[i]] |= holds_main[i]
        in_main, depth, children, place = [False] * n, [0] * n, [0] * n, [0] * n
        whole = [chars[0]] * n  # text of the marked part around an element, or of the page
        boilerplate = [False] * n
        # Siblings with the same name count together: a page may be built of "widgets" only.
        names = [(self.parent[i], self.tag[i] if self.tag[i] in BOILERPLATE else "", *sorted(self.words[i] & LAYOUT))
                 for i in range(n)]
        held: dict[tuple, int] = {}
        for name, size in zip(names, chars):
            held[name] = held.get(name, 0) + size
        # Smallest share of the text held by parts that are named as layout, or as other content, and hold this element.
        layout, other = [1.0] * n, [1.0] * n
        for i in range(1, n):
            p = self.parent[i]
            depth[i], in_main[i] = depth[p] + 1, in_main[p] or main[p]
            place[i] = children[p]
            children[p] += 1
            whole[i] = chars[p] if main[p] and not in_main[p] else whole[p]
            layout[i], other[i] = layout[p], other[p]
            boilerplate[i] = self.tag[i] in BOILERPLATE and not (self.tag[i] == "header" and in_main[i])
            if in_main[i] or not holds_main[i]:
                if boilerplate[i] or self.words[i] & (LAYOUT - {"header"} if in_main[i] else LAYOUT):
                    layout[i] = min(layout[i], held[names[i]] / (whole[i] or 1))
                if self.words[i] & OTHER:
                    other[i] = min(other[i], chars[i] / (whole[i] or 1))
        outside = holds_main[0]
        # Share of the text in no named part; without any, a name with much text is one of a wrapper.
        text = [i for i in range(n) if own[i] and (in_main[i] or main[i] or not outside)]
        bare = sum(own[i] for i in text if min(layout[i], other[i]) > 0.95) / (sum(own[i] for i in text) or 1)
        return np.array([(
            boilerplate[i], bool(self.words[i] & AROUND), layout[i],
            outside and not (in_main[i] or holds_main[i]), bool(self.words[i] & WITHIN), np.log1p(chars[i]),
            linked[i] / (chars[i] or 1), chars[i] / tags[i], depth[i], chars[i] / (chars[self.parent[i]] or 1),
            place[i] / children[self.parent[i]] if i else 0, self.tag[i] in TEXTUAL, other[i], bare) for i in range(n)],
            dtype=float)

    def text(self, odds: np.ndarray) -> str:
        """Text of the elements kept for these log odds."""
        total = odds.tolist()
        for i in range(len(total) - 1, 0, -1):
            total[self.parent[i]] += max(0.0, total[i])
        kept = [total[0] > 0]
        for i in range(1, len(total)):
            kept.append(total[i] > 0 and kept[self.parent[i]])
        blocks: dict[int, list[str]] = {}
        for i, block, text, _ in self.pieces:
            if kept[i]:
                blocks.setdefault(block, []).append(text)
        return " ".join(filter(None, (" ".join("".join(b).split()) for b in blocks.values())))


def parse(source: str) -> Page:
    """Elements and text of a page; unclosed, misplaced and unknown tags are accepted.

    The time grows with the length of the page only, however its tags are nested.
    """
    page, stack, at, block, links = Page(), [("html", 0)], 0, 0, 0
    open_at: dict[str, list[int]] = {}  # where each tag stands in the stack
    unclosed: set[str] = set()  # opaque elements without an end tag in the rest of the page

    def say(text: str) -> None:
        if text:
            page.pieces.append((stack[-1][1], block, html.unescape(text), links > 0))

    def innermost(tags: set[str]) -> int:
        return max((open_at[tag][-1] for tag in tags if open_at.get(tag)), default=0)

    def close(depth: int) -> None:
        nonlocal block, links
        for tag, _ in stack[depth:]:
            links -= tag == "a"
            block += tag not in INLINE
        for tag, _ in reversed(stack[depth:]):
            open_at[tag].pop()
        del stack[depth:]

    while found := MARKUP.search(source, at):
        say(source[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if depth := innermost({tag}):
                close(depth)
            continue
        if tag in OPAQUE:
            end = None if tag in unclosed else re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            if end is None:
                unclosed.add(tag)
            at = end.end() if end else len(source) if tag in ("script", "style", "textarea", "title") else at
            continue
        if tag in VOID:
            say(" " if tag in ("br", "hr", "img") else "")
            continue
        words = _attribute_words(found[3]) if found[3] else set()
        own = tag not in INLINE or bool(words & AROUND)
        if tag not in INLINE:
            ended, limit = ENDS.get(tag, ({"p"}, {"table", "button"}))
            if (depth := innermost(ended)) > innermost(limit):
                close(depth)
            block += 1
        if own:
            page.parent.append(stack[-1][1])
            page.tag.append(tag)
            page.words.append(words)
        open_at.setdefault(tag, []).append(len(stack))
        stack.append((tag, len(page.parent) - 1 if own else stack[-1][1]))
        links += tag == "a"
    say(source[at:])
    return page


def _attribute_words(attributes: str) -> set[str]:
    words = {w.lower() for _, value in ATTRIBUTE.findall(attributes) for w in WORD.findall(value)}
    return words | {"popup"} if HIDDEN.search(attributes) else words


def labelled_elements(page: Page, masked: bool) -> tuple[np.ndarray, np.ndarray]:
    """Features and classes of a page with a marked main part; ``masked`` hides the mark.

    Named parts inside the mark may or may not belong to the text and are left out.
    """
    x = page.features()
    y = x[:, 3] == 0
    clear = ~y | (x[:, 2] == 1) & (x[:, 12] == 1)
    return (page.features(masked=True) if masked else x)[clear], y[clear].astype(float)


def practice_elements(page: Page, masked: bool) -> tuple[np.ndarray, np.ndarray]:
    """Features and classes of a practice page."""
    beside = [False] * len(page.parent)
    for i in range(1, len(beside)):
        beside[i] = beside[page.parent[i]] or BESIDE in page.words[i]
    return page.features(masked), 1.0 - np.array(beside)


def practice_pages(n: int, seed: int = 3) -> Iterator[str]:
    """Made-up pages of random parts: an article, with or without a mark, among all kinds of surroundings.

    Wrappers of the page, the article or its pieces may have the same names as surroundings.
    Only every second page has plain text beside a marked article: without the mark it could not be told apart.
    """
    rng = np.random.default_rng(seed)
    other, layout, hints, tags = sorted(OTHER), sorted(LAYOUT), sorted(AROUND), sorted(BOILERPLATE)

    def text(lengths: tuple[int, ...] = (2, 12, 60)) -> str:
        return "word " * int(rng.geometric(1 / rng.choice(lengths)))

    def paragraphs() -> str:
        return "".join(f"<p>{text()}</p>" for _ in range(rng.integers(1, 9))) if rng.random() < 0.7 else text()

    def around() -> str:
        if rng.random() < 0.5:  # other content can be as long as an article
            inner = paragraphs() if rng.random() < 0.7 else links()
            return f'<div class="{rng.choice(other)} {BESIDE}">{inner}</div>'
        inner = "".join([f"<h3>{text((2,))}</h3>", f"<p>{text((2, 12))}</p>", text((2, 12)), links()][k]
                        for k in sorted(rng.choice(4, rng.integers(1, 4), replace=False)))
        tag = rng.choice(tags)
        return (f'<{tag} class="{BESIDE}">{inner}</{tag}>' if rng.random() < 0.5
                else f'<div class="{rng.choice(layout)} {BESIDE}">{inner}</div>')

    def links() -> str:
        return f"<ul>{'<li><a>word</a>' * int(rng.choice([4, 12, 40]))}</ul>"

    def wrapped(inner: str, names: list[str], share: float) -> str:
        return f'<div class="{rng.choice(names)}">{inner}</div>' if rng.random() < share else inner

    for i in range(n):
        name, named = [rng.choice(layout)], float(rng.random() < 0.2)  # of the article's pieces
        body = "".join(wrapped(f"<h1>{text()}</h1>", name, named) * (rng.random() < 0.6)
                       + wrapped(paragraphs(), name, named) + around() * (rng.random() < 0.2)
                       for _ in range(rng.integers(1, 4)))
        mark = rng.choice(["<article>", "<main>", "<main><article>", "<div>", '<div id="content">', ""])
        body = mark + wrapped(body, layout, 0.2) + "".join(f"</{t}>" for t in reversed(re.findall(r"<(\w+)", mark)))
        parts = [around() for _ in range(rng.integers(0, 5))]
        if i % 2 and re.search("main|article", mark):  # unmarked text beside a marked article
            parts += [f'<p class="{BESIDE}">{text()}</p>', f'<div class="{BESIDE}">{paragraphs()}</div>']
        parts.insert(int(rng.integers(0, len(parts) + 1)), wrapped(body, layout, 0.2))
        yield wrapped("".join(parts), hints, 0.3)


def train(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> boosting.BoostedTrees:
    """Fit the trees on practice pages and up to about ``sample_pages`` pages with a marked main part."""
    rows = pages.select(F.col(html_col).alias("html")).where("html is not null")
    share = min(1.0, sample_pages / max(1, rows.count()))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marked = [(key, page) for key, page in zip(batch["key"], map(parse, batch["html"])) if MAIN & {*page.tag}]
            found = [(key, *labelled_elements(page, key % 2 == 0)) for key, page in marked]
            if found:
                yield pd.DataFrame([(key, x.ravel(), y) for key, x, y in found], columns=["key", "x", "y"])

    sample = distinct_sample(rows, "html", F.lit(share)).withColumn("key", F.xxhash64("html"))
    found = sample.mapInPandas(describe, "key long, x array<double>, y array<double>").collect()
    parts = [(np.reshape(r["x"], (-1, FEATURES)), np.array(r["y"])) for r in sorted(found, key=lambda r: r["key"])]
    parts += [practice_elements(parse(page), i % 2 == 0) for i, page in enumerate(practice_pages(sample_pages))]
    return boosting.fit(np.concatenate([x for x, _ in parts]), np.concatenate([y for _, y in parts]))


def main_text(spark: SparkSession, trees: boosting.BoostedTrees, source: Column) -> Column:
    """Main text of each page, '' if it has none or the page is null."""
    shared = spark.sparkContext.broadcast((trees.base, trees.features, trees.thresholds, trees.leaves))

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trees = boosting.BoostedTrees(*shared.value)
        for sources in batches:
            out = []
            for text in sources:
                page = parse(text or "")
                out.append(page.text(trees.score(page.features())))
            yield pd.Series(out, dtype=object)

    return extract(source)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = corpus_table(spark, data_dir, "pages")
    found = pages.select("page_id", "url", main_text(spark, train(pages), F.col("html")).alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
