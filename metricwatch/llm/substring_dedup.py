"""Removing passages that an earlier document has: every repeated ``LENGTH``-byte string is found.

Strings are compared by prefix polynomial hashes: one running sum over a text gives the
hash of any of its substrings.  Sorting by hash brings equal strings together, and their
bytes are compared before anything is removed.

Sorting every string of a corpus would need many times its size, so two steps narrow it
down without losing a match.  Each ``LENGTH``-byte string names an anchor: the ``GRAM``-byte
piece inside it with the smallest hash.  Equal strings name equal anchors.  First, only the
anchors' hashes are grouped, and those that one text alone has are dropped.  Then the
strings around the remaining anchors, as one piece of text for each anchor, are sorted and compared.

Copies are settled early.  Of documents with equal texts, only the first takes part; the
others lose all they have.  What several texts of one batch share is settled within the
batch, which sends a single one of them on to be compared with other batches.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricwatch.llm.tables import corpus_table, run_folder, stored

LENGTH = 50
GRAM = 28
# Bytes of text whose pieces one task compares.
RANGE_BYTES = 1_000_000
# A list of anchors is so much smaller than their pieces that one task groups those of this many ranges.
LISTED_RANGES = 24

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


class PrefixHashes:
    """Hashes of all substrings of one length, from running sums of byte times power."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def __call__(self, text: np.ndarray, length: int) -> np.ndarray:
        n = len(text)
        if n < length:
            return np.empty(0, dtype=np.uint64)
        if len(self.powers) < n:
            size = max(n, 2 * len(self.powers))
            self.powers, self.inverses = (
                np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base % 2**64, dtype=np.uint64)], dtype=np.uint64)
                for base in (_BASE, pow(_BASE, -1, 2**64)))
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum((text + np.uint64(1)) * self.powers[:n],
                                                                       dtype=np.uint64)])
        x = (sums[length:] - sums[:-length]) * self.inverses[:n - length + 1]
        x = (x ^ (x >> np.uint64(32))) * _MIX
        return x ^ (x >> np.uint64(32))


def anchors(text: np.ndarray, hashes: PrefixHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each anchor of a text, and the first and last start of the strings that name it."""
    grams = hashes(text, GRAM)
    if len(text) < LENGTH:
        return grams[:0], np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    smallest, width = grams, 1
    while width < LENGTH - GRAM + 1:  # smallest hash of ever wider windows
        step = min(width, LENGTH - GRAM + 1 - width)
        smallest, width = np.minimum(smallest[:-step], smallest[step:]), width + step
    first = np.flatnonzero(np.r_[True, smallest[1:] != smallest[:-1]])
    return smallest[first], first, np.r_[first[1:], len(smallest)] - 1


def _range_of(anchor: np.ndarray, ranges: int) -> np.ndarray:
    return ((anchor >> np.uint64(32)) % np.uint64(ranges)).astype(np.int64)


def _split(order_by: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each value of ``order_by`` and where it stands."""
    if not len(order_by):
        return
    order = np.argsort(order_by, kind="stable")
    values, starts = np.unique(order_by[order], return_index=True)
    yield from zip(values.tolist(), np.split(order, starts[1:]), strict=True)


def _anchor_lists(ranges: int):
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = PrefixHashes()
        for batch in batches:
            batch = batch.drop_duplicates("key")
            found = [np.unique(anchors(np.frombuffer(t.encode(), dtype=np.uint8), hashes)[0]) for t in batch["text"]]
            key = np.repeat(batch["key"].to_numpy(), [len(f) for f in found])
            anchor = np.concatenate([np.empty(0, dtype=np.uint64), *found])
            order = np.argsort(anchor, kind="stable")
            repeated = anchor[order][1:] == anchor[order][:-1]
            later = np.r_[False, repeated][:len(order)]
            shared = later | np.r_[repeated, False][:len(order)]
            shift = int(key[0]) % ranges if len(key) else 0
            out = []
            for settled, rows in ((False, order[~later]), (True, order[shared])):
                for r, at in _split(_range_of(anchor[rows], ranges)):
                    at = rows[at]
                    at = at[np.argsort(key[at], kind="stable")]
                    keys, counts = np.unique(key[at], return_counts=True)
                    # Settled anchors only pass through, so any task may take them.
                    out.append(((r + shift) % ranges if settled else r, r, settled, keys, counts.astype(np.int32),
                                anchor[at].astype(np.uint32).tobytes()))
            yield pd.DataFrame(out, columns=["task", "range", "settled", "keys", "counts", "anchors"])

    return listed


def _shared_anchors(part: pd.DataFrame) -> pd.DataFrame:
    """Anchors that several texts have, for each of these texts."""
    out = [(key, row.range, shared.tobytes()) for row in part[part["settled"]].itertuples()
           for key, shared in zip(row.keys, np.split(np.frombuffer(row.anchors, dtype=np.uint32),
                                                     np.cumsum(row.counts)[:-1]), strict=True)]
    part = part[~part["settled"]]
    if len(part):
        key = np.repeat(np.concatenate(part["keys"].to_list()), np.concatenate(part["counts"].to_list()))
        anchor = np.frombuffer(b"".join(part["anchors"]), dtype=np.uint32)
        # A text whose copies came in several batches still counts once.
        order = np.lexsort((key, anchor))
        new = np.r_[True, (anchor[order][1:] != anchor[order][:-1]) | (key[order][1:] != key[order][:-1])]
        order = order[new]
        same = anchor[order][1:] == anchor[order][:-1]
        rows = order[np.r_[False, same] | np.r_[same, False]]
        r = int(part["range"].iloc[0])
        out += [(k, r, anchor[rows[at]].tobytes()) for k, at in _split(key[rows])]
    return pd.DataFrame(out, columns=["key", "range", "shared"])


def _joined(stretches: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(id, start, stop) with touching stretches of a document made one."""
    out: list[tuple[int, int, int]] = []
    for doc, start, stop in sorted(stretches):
        if out and out[-1][0] == doc and start <= out[-1][2]:
            out[-1] = (doc, out[-1][1], max(stop, out[-1][2]))
        else:
            out.append((doc, start, stop))
    return out


def _pieces(ranges: int, listed_ranges: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = PrefixHashes()
        for batch in batches:
            holders: dict[bytes, tuple[int, list[tuple[int, int]]]] = {}
            for doc, text, shared in batch[["id", "text", "shared"]].itertuples(index=False, name=None):
                data = text.encode()
                anchor, first, last = anchors(np.frombuffer(data, dtype=np.uint8), hashes)
                known = np.concatenate([np.frombuffer(s["shared"], dtype=np.uint32) + (np.uint64(s["range"]) << np.uint64(32))
                                        for s in shared])
                listed = _range_of(anchor, listed_ranges).astype(np.uint64) << np.uint64(32)
                wanted = np.isin(anchor.astype(np.uint32) + listed, known)
                place = _range_of(anchor[wanted], ranges)
                for r, a, b in zip(place.tolist(), first[wanted].tolist(), last[wanted].tolist(), strict=True):
                    holders.setdefault(data[a:b + LENGTH], (r, []))[1].append((doc, a))
            parts: dict[int, list] = {}
            settled = []
            for piece, (r, held) in holders.items():
                least = min(held)[0]
                for doc, a in held:
                    if doc == least:
                        parts.setdefault(r, []).append((doc, a, piece))
                    else:
                        settled.append((doc, a, a + len(piece)))
            out = [(r, [p[0] for p in ps], [p[1] for p in ps], [len(p[2]) for p in ps], b"".join(p[2] for p in ps))
                   for r, ps in parts.items()]
            if settled:  # these only pass through, so any task may take them
                ids, starts, stops = zip(*_joined(settled), strict=True)
                out.append((ids[0] % ranges, ids, starts, [b - a for a, b in zip(starts, stops, strict=True)], None))
            yield pd.DataFrame(out, columns=["range", "ids", "starts", "lengths", "bytes"])

    return cut


def repeated_strings(doc: np.ndarray, lengths: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece and offset of every string that a piece of a document with a smaller id has too."""
    ends = np.cumsum(lengths)
    per_piece = lengths - LENGTH + 1
    piece = np.repeat(np.arange(len(doc)), per_piece)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(per_piece) - per_piece, per_piece)
    at = (ends - lengths)[piece] + offset
    value = PrefixHashes()(data, LENGTH)[at]
    order = np.lexsort((doc[piece], value))
    at, value = at[order], value[order]
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    while True:  # the first string of a hash is the earliest document's; others are compared with it byte by byte
        lead = np.maximum.accumulate(np.where(np.r_[True, value[1:] != value[:-1]], np.arange(len(value)), 0))
        differs = np.zeros(len(value), dtype=bool)
        for start in range(0, len(value), 500_000):
            rows = slice(start, start + 500_000)
            differs[rows] = (strings[at[rows]] != strings[at[lead[rows]]]).any(axis=1)
        if not differs.any():
            break
        value[differs] += np.uint64(1)  # different strings of one hash: these get another and are sorted again
        again = np.lexsort((doc[piece[order]], value))
        order, at, value = order[again], at[again], value[again]
    owner = doc[piece[order]]
    found = order[owner > owner[lead]]
    return piece[found], offset[found]


def _repeats(part: pd.DataFrame) -> pd.DataFrame:
    """Removed stretches (id, start, stop) within the pieces of one range."""
    settled = part["bytes"].isna()
    out = [pd.DataFrame({"id": row.ids, "start": row.starts, "stop": row.starts + row.lengths})
           for row in part[settled].itertuples()]
    part = part[~settled]
    if len(part):
        doc, starts, lengths = (np.concatenate(part[c].to_list()) for c in ("ids", "starts", "lengths"))
        data = np.frombuffer(b"".join(part["bytes"]), dtype=np.uint8)
        piece, offset = repeated_strings(doc, lengths, data)
        order = np.lexsort((offset, piece))
        piece, offset = piece[order], offset[order]
        new = np.r_[True, (piece[1:] != piece[:-1]) | (offset[1:] != offset[:-1] + 1)][:len(piece)]
        last = np.r_[new[1:], True][:len(piece)]
        start = starts[piece[new]] + offset[new]
        out.append(pd.DataFrame({"id": doc[piece[new]], "start": start,
                                 "stop": starts[piece[last]] + offset[last] + LENGTH}))
    return pd.concat(out)


@F.pandas_udf(T.StructType([T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                            T.StructField("kept", T.BinaryType())]))
def _without(texts: pd.Series, stretches: pd.Series) -> pd.DataFrame:
    out = []
    for text, found in zip(texts, stretches, strict=True):
        data, kept, at, removed, spans = (text or "").encode(), [], 0, 0, 0
        for start, stop in sorted((s["start"], s["stop"]) for s in found) if found is not None else ():
            if start > at or not spans:
                kept.append(data[at:start])
                spans += 1
                at = start
            removed += max(0, stop - at)
            at = max(at, stop)
        out.append((removed, spans, b"".join([*kept, data[at:]])))
    return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every document without the bytes of strings that a smaller id has: id, n_bytes, n_removed, n_spans, kept.

    ``kept`` is the rest as bytes, since a cut may fall inside a character.  A null text is
    empty.  Ids are taken as unique; rows that repeat an id count as the same document.
    """
    folder = run_folder(docs.sparkSession, "repeats")
    texts = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
             .withColumn("key", F.xxhash64("text")))
    rows = texts.select("id", "key", F.octet_length("text").cast("long").alias("n"), F.sha2("text", 256).alias("digest"))
    firsts = rows.groupBy("digest").agg(F.min("id").alias("first"))
    rows = stored(rows.join(firsts, "digest").select("id", "key", "n", "first"), os.path.join(folder, "rows"))
    size = rows.where("id = first").agg(F.sum("n")).first()[0] or 0
    ranges, listed_ranges = 1 + size // range_bytes, 1 + size // (LISTED_RANGES * range_bytes)

    listed = texts.select("key", "text").mapInPandas(
        _anchor_lists(listed_ranges),
        "task long, range long, settled boolean, keys array<long>, counts array<int>, anchors binary")
    shared = (listed.groupBy("task").applyInPandas(_shared_anchors, "key long, range long, shared binary")
              .groupBy("key").agg(F.collect_list(F.struct("range", "shared")).alias("shared")))
    due = stored(shared.join(rows.where("id = first").select("id", "key").distinct(), "key"),
                 os.path.join(folder, "shared"))
    pieces = texts.join(due, ["id", "key"]).mapInPandas(
        _pieces(ranges, listed_ranges),
        "range long, ids array<long>, starts array<long>, lengths array<long>, bytes binary")
    found = stored(pieces.groupBy("range").applyInPandas(_repeats, "id long, start long, stop long"),
                   os.path.join(folder, "stretches"))
    copies = rows.where((F.col("id") != F.col("first")) & (F.col("n") >= LENGTH))
    stretches = (found.union(copies.select("id", F.lit(0).cast("long"), "n")).groupBy("id")
                 .agg(F.collect_list(F.struct("start", "stop")).alias("stretches")))
    return (texts.join(stretches, "id", "left")
            .select("id", F.octet_length("text").cast("long").alias("n_bytes"),
                    _without("text", "stretches").alias("found")).select("id", "n_bytes", "found.*"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier ones are removed."""
    found = without_repeats(corpus_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))
