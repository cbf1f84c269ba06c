import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airstate.llm import byte_pair, token_counts
from airstate.llm.byte_pair import SPLIT, BytePairs, EditableText, encoded_documents, parse_ranks

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    (1, "It's the  end\n\n of it, isn't it?  "), (2, None), (3, ""), (4, " "), (5, "a<|endoftext|>b <|endoftext|>"),
    (6, "é中文😀 ２３ \x1c\x85​"), (7, "ab" * 30_000), (8, " ".join(["word", "wörd,"] * 20_000)), (8, "again"), (None, "x 's"),
]


@pytest.fixture(scope="module")
def pairs():
    with open(RANKS, "rb") as f:
        return BytePairs(parse_ranks(f.read()))


@pytest.fixture(scope="module")
def library(pairs):
    return tiktoken.Encoding("test", pat_str=SPLIT.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"),
                             mergeable_ranks=pairs.ranks, special_tokens={})


def test_encoding_round_trip(spark, library):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS decoded")
    got = sorted(((r.doc_id, r.n_tokens, bytes(r.ids), bytes(r.decoded)) for r in encoded_documents(docs, RANKS).collect()), key=str)
    want = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in ODD]
    assert got == sorted(((i, len(e), np.array(e, "<u4").tobytes(), b) for i, e, b in want), key=str)
    assert encoded_documents(docs.limit(0), RANKS).count() == 0


@settings(max_examples=200, deadline=None)
@given(start=st.text(max_size=30), edits=st.lists(st.tuples(st.integers(0, 40), st.integers(0, 5), st.text(max_size=6)), max_size=4))
def test_edits_equal_encoding_anew(pairs, library, start, edits):
    text, kept = start, EditableText(pairs, start)
    for at, length, new in edits:
        at = min(at, len(text))
        end = min(at + length, len(text))
        text = text[:at] + new + text[end:]
        kept.replace(at, end, new)
        assert kept.ids == library.encode_ordinary(text)


def test_an_edit_of_a_long_text_encodes_only_its_surroundings(pairs):
    kept = EditableText(pairs, " ".join(random.Random(3).choices(["alpha", "beta", "gamma"], k=5000)))
    before = kept.reencoded
    kept.replace(10_000, 10_001, "zz")
    kept.append(" end")
    assert kept.reencoded - before < 60


def test_counts_equal_the_library(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "TABLE_WORDS", 1)
    library = Tokenizer.from_file(JSON)
    docs = spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("*", "'x' AS word", "1 AS n")
    got = token_counts.token_counts(docs, JSON).collect()
    want = [(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 512) for i, t in ODD]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert token_counts.token_counts(docs.limit(0), JSON).count() == 0
    assert byte_pair.split_words("a b  c\n d") == ["a", "b  c\n d"]
