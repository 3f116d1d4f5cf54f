import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from metricwatch.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows):
    """All rows of the audit, word by word and pair by pair."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    found = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= 10]
        others = sorted({s for of, s in groups if of == lang} - {source})
        whole = sum((counts[lang, s] for s in [source, *others]), Counter())
        share = lambda of, t: 1 + 10**9 * (of[t] + 2) // (sum(of[k] for k in kept) + 2 * len(kept))
        apart = lambda a, b, t: (share(a, t) - share(b, t)) ** 2 // (share(a, t) + share(b, t))
        own = counts[lang, source]
        pairs = [(sum(apart(own, counts[lang, s], t) for t in kept), s) for s in others]
        terms = [(apart(own, whole, t), t) for t in kept if own[t] and share(own, t) > share(whole, t)]
        for part, values in (("pair", pairs), ("term", terms)):
            values = sorted(values, key=lambda v: (-v[0], v[1].encode()))
            found |= {(lang, source, part, item, value, rank + 1) for rank, (value, item) in enumerate(values)
                      if part == "pair" or rank < 10}
    return found


@pytest.mark.parametrize("block", [7, 20_000])
def test_audit_equals_word_by_word_comparison(spark, words, root, monkeypatch, block):
    monkeypatch.setattr(divergence, "ENTRIES_AT_ONCE", block)
    rows = [(i, " ".join(words(40, i, 60)).title().replace("W", "Wört-" if i % 3 else "w") + " Ä É-é ABC",
             ["en", "de", None][i % 3], ["a", "b", None, "d", "a"][i % 5]) for i in range(150)]
    rows += [(200 + i, text, "fr", source) for i, (text, source) in enumerate([("only one", "x"), (None, "y"), ("", "z")])]
    # Numbers stand for nothing here, so make words of them.
    rows = [(i, text and text.translate({48 + d: 97 + d for d in range(10)}), lang, source) for i, text, lang, source in rows]
    docs = spark.createDataFrame([(*r, "clash") for r in rows + rows[:4]], "doc_id long, text string, lang string, source string, term string")
    found = [tuple(r) for r in divergence.audit(docs, root).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows + rows[:4])


def test_empty_table_gives_no_rows(spark, root):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert divergence.audit(docs, root).collect() == []


def test_runs_of_large_counts_are_exact():
    counts = np.array([[5 * 10**12, 0, 0, 3], [10**12, 0, 0, 3]])
    [(_, _, value)] = divergence.compare_columns(counts, np.array([1, 1000, 50, 2]), [5 * 10**12 + 6, 10**12 + 6], 1053)
    share = lambda n, total: 1 + 10**9 * (n + 2) // (total + 2 * 1053)
    columns = [(5 * 10**12, 10**12, 1), (0, 0, 1050), (3, 3, 2)]
    shares = [(share(a, 5 * 10**12 + 6), share(b, 10**12 + 6), n) for a, b, n in columns]
    assert value == sum((p - q) ** 2 // (p + q) * n for p, q, n in shares)
