"""Byte-pair encoding of whole texts in independent fragments, and decoding.

No merge can cross a pair of neighbouring bytes that occurs inside no token of the
vocabulary, so such a pair marks a certain cut, wherever the tokenizer's own word
splitting gives the same pieces on both sides.  In byte-level vocabularies these are above
all the pairs of a word's last byte and a space.  Texts are cut there first; fragments that
are still long, as in scripts without spaces, are cut at all other such pairs.  Each
fragment is encoded on its own, and the ids are concatenated.  Repeated fragments are
encoded once.  The ids equal those of encoding the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metricwatch.llm.tables import corpus_table

TOKENIZER_FILE = "byte_bpe_50k.json"
# Fragments a task remembers before it starts afresh.
REMEMBERED_FRAGMENTS = 150_000
# Fragments with more characters are cut further.
LONG_FRAGMENT = 32

_SPACE_AFTER_BLANK = re.compile(r"(?:\A|\s) ")
_CUT = re.compile(r"(?<=\S)(?= )")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def joined_pairs(pieces: list[bytes]) -> np.ndarray:
    """For every two bytes, whether some token holds them side by side."""
    held = np.frombuffer(b"".join(pieces), np.uint8)
    token = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    inside = token[1:] == token[:-1]
    joined = np.zeros((256, 256), bool)
    joined[held[:-1][inside], held[1:][inside]] = True
    return joined


class FragmentCodec:
    """Encoder and decoder for one byte-level tokenizer, given as the text of its JSON file."""

    def __init__(self, spec: str):
        settings = json.loads(spec)
        if settings.get("normalizer") or (settings.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("only byte-level tokenizers without a normalizer can be cut into fragments")
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        alphabet = byte_alphabet()
        added = {t["id"]: t["content"].encode() for t in settings["added_tokens"]}
        size = max([*settings["model"]["vocab"].values(), *added]) + 1
        self.pieces = [b""] * size
        for token, i in settings["model"]["vocab"].items():
            self.pieces[i] = added[i] if i in added else bytes(alphabet[c] for c in token)
        for i, content in added.items():
            self.pieces[i] = content
        # Pairs of a byte and a space that some token holds; they forbid a cut unless the byte ends a blank,
        # after which texts are never cut.
        self.cuts_at_spaces = all(piece[:i].decode("utf-8", "replace")[-1].isspace()
                                  for piece in self.pieces for i in range(1, len(piece)) if piece[i] == 0x20)
        self.joined = joined_pairs(self.pieces)
        self.first, self.later = _Encoded(self, ""), _Encoded(self, " ")

    def cut(self, fragment: str) -> list[str]:
        """``fragment`` in parts, cut at every pair of bytes that no token holds.

        After a blank and before an apostrophe the word splitting looks further than the pair, so they are no cuts.
        """
        data = np.frombuffer(fragment.encode(), np.uint8)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        free = np.flatnonzero(~self.joined[data[starts[1:] - 1], data[starts[1:]]]) + 1
        cuts = [0, *(i for i in free.tolist() if fragment[i] != "'" and not fragment[i - 1].isspace()), len(fragment)]
        return [fragment[i:j] for i, j in zip(cuts, cuts[1:])]

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        if len(self.first) + len(self.later) > REMEMBERED_FRAGMENTS:
            self.first.clear()
            self.later.clear()
        if not text:
            return b""
        if not self.cuts_at_spaces:
            return self.first[text]
        if _SPACE_AFTER_BLANK.search(text):  # a space after white space may belong to the same piece
            return b"".join(map(self.first.__getitem__, _CUT.split(text)))
        start, *rest = text.split(" ")
        return self.first[start] + b"".join(map(self.later.__getitem__, rest))

    def decode(self, ids: bytes) -> str:
        """Text of the ids; ids that the vocabulary lacks are passed over, broken UTF-8 is replaced."""
        codes = np.frombuffer(ids, dtype="<u4")
        codes = codes[codes < len(self.pieces)]
        return b"".join(map(self.pieces.__getitem__, codes.tolist())).decode("utf-8", "replace")


class _Encoded(dict):
    """Ids of each fragment, worked out when it first comes up; ``lead`` is what stood before the fragment."""

    def __init__(self, codec: FragmentCodec, lead: str):
        super().__init__()
        self.codec, self.lead = codec, lead

    def __missing__(self, fragment: str) -> bytes:
        text = self.lead + fragment
        parts = self.codec.cut(text) if len(text) > LONG_FRAGMENT else [text]
        ids = [i for part in parts for i in self.codec.tokenizer.encode(part, add_special_tokens=False).ids]
        self[fragment] = found = np.array(ids, dtype="<u4").tobytes()
        return found


def read_tokenizer(path: str | None = None) -> str:
    """Text of a tokenizer's JSON file; by default the byte-level one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def encode(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """Token ids of each text (little-endian unsigned 32-bit integers); a null text counts as empty."""
    shared = spark.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = FragmentCodec(shared.value)
        for texts in batches:
            yield pd.Series([codec.encode(t or "") for t in texts], dtype=object)

    return encoded(text)


def decode(spark: SparkSession, ids: Column, tokenizer: str) -> Column:
    """Text of each id sequence as ``encode`` returns them; null counts as empty."""
    shared = spark.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = FragmentCodec(shared.value)
        for sequences in batches:
            yield pd.Series([codec.decode(ids or b"") for ids in sequences], dtype=object)

    return decoded(ids)


def round_trip(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """Both at once, in one pass over the texts: ``ids`` as from ``encode`` and the text ``decoded`` from them."""
    shared = spark.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("ids binary, decoded string")
    def there_and_back(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = FragmentCodec(shared.value)
        for texts in batches:
            ids = [codec.encode(t or "") for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [codec.decode(i) for i in ids]}, dtype=object)

    return there_and_back(text)


def tokenised_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Round trip of every document: number of tokens and digests of the ids and of the decoded text."""
    tokenizer = read_tokenizer(tokenizer_path)
    docs = corpus_table(spark, data_dir, "documents")
    both = docs.select("doc_id", round_trip(spark, F.col("text"), tokenizer).alias("found"))
    return both.select("doc_id", "found.*").select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
