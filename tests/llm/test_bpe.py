import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metricwatch.llm import bpe

TEXTS = [None, "", " ", "   ", "a", " a", "a ", "a  b", "a \n b", "\n\n a\t b ", "don't  we'll 's", "!'s it's", "é è x  ñ",
         "漢字 かな 🙂 🙂", "x  y", "<|endoftext|>", "a <|endoftext|> b", "a<|endoftext|>b", "\x00\x1f \x1c x", "word " * 20_000,
         "x" * 50_000]


def test_same_ids_and_text_as_whole_texts(spark):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice("ab é'1.\n\t  sSt😀") for _ in range(rng.randrange(60))) for _ in range(500)]
    spec = bpe.read_tokenizer()
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    found = rows.select("i", bpe.round_trip(spark, F.col("text"), spec).alias("both"),
                        bpe.encode(spark, F.col("text"), spec).alias("ids"))
    found = found.select("*", bpe.decode(spark, F.col("ids"), spec).alias("decoded")).collect()
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    for r in found:
        ids = whole.encode(texts[r["i"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r["ids"]), "<u4").tolist() == ids, texts[r["i"]]
        assert r["decoded"] == whole.decode(ids, skip_special_tokens=False) == r["both"]["decoded"]
        assert r["both"]["ids"] == r["ids"]


def test_broken_ids_and_other_tokenizers():
    codec = bpe.FragmentCodec(bpe.read_tokenizer())
    assert codec.cuts_at_spaces
    assert codec.decode(np.array([10**6, *codec.tokenizer.encode("ok").ids], "<u4").tobytes()) == "ok"
    with pytest.raises(ValueError):
        bpe.FragmentCodec('{"normalizer": {"type": "Lowercase"}, "pre_tokenizer": {"type": "ByteLevel"}}')


def test_texts_without_spaces_are_cut_where_no_token_joins_two_bytes():
    spec = bpe.read_tokenizer()
    codec, whole = bpe.FragmentCodec(spec), Tokenizer.from_str(spec)
    assert len(codec.cut("漢字かな交じり文" * 20)) > 20 and "".join(codec.cut("漢字かな交じり文" * 20)) == "漢字かな交じり文" * 20
    # Made-up strings of signs that the word splitting treats in different ways.
    signs = "aQzé漢字\u3000\u00a0'sretll!?<|>0979\n\t\r\x1f\x85\U0001f600ЖЩ\u0301" + " "
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=rng.randrange(33, 120)))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)
