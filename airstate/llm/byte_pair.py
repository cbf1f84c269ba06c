"""Byte-level byte-pair encoding and decoding by prefix dynamic programming.

Of every prefix of a byte string, exactly one token can be the last of its
encoding.  Storing that token for each prefix gives the whole encoding by
reading backwards, takes time in proportion to the length, and stays valid
when bytes are appended: :class:`EditableText` re-encodes only what an append
or an edit can have changed.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pieces that are encoded separately: contractions, words, numbers, other signs, white space.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Encoded words, and encoded pieces of words, that a Python worker remembers.
CACHED_WORDS = 500_000
#: Pairs of tokens of which a worker remembers whether they stay apart.
REMEMBERED_PAIRS = 500_000
#: Cuts a text at single spaces between other signs.  A piece never runs over
#: such a space, so the words' encodings, each with its space, make up the text's.
split_words = re.compile(r" (?<=\S )(?=\S)").split
_NEVER = 1 << 62


class BytePairs:
    """A vocabulary of byte strings with their ranks, lowest merged first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.bytes_of = {i: t for t, i in ranks.items()}
        self._born = {i: i if len(t) > 1 else -1 for t, i in ranks.items()}  # single bytes are there from the start
        self._halves = {i: self._split(t, i) for t, i in ranks.items() if len(t) > 1}
        self._merged = {pair: i for i, pair in self._halves.items()}
        self._apart: dict[tuple[int, int], bool] = {}
        self._endings = ahocorasick.Automaton()
        for token, i in ranks.items():
            self._endings.add_word(token.decode("latin-1"), (i, len(token)))
        self._endings.make_automaton()

    def _split(self, token: bytes, rank: int) -> tuple[int, int]:
        """The two tokens whose merge makes ``token``."""
        ends = list(range(len(token) + 1))
        while len(ends) > 3:
            r, k = min((self.ranks.get(token[ends[k - 1] : ends[k + 1]], _NEVER), k) for k in range(1, len(ends) - 1))
            if r >= rank:
                raise ValueError(f"{token!r} can't be made by merges of lower rank")
            del ends[k]
        return self.ranks[token[: ends[1]]], self.ranks[token[ends[1] :]]

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together.

        At any moment of merging one part of ``left`` ends, and one part of
        ``right`` begins, at the border.  They would merge across it if their
        union is a token whose turn comes while both exist; of equal ranks
        the leftmost pair merges first.
        """
        born, halves, merged = self._born, self._halves, self._merged
        left_until = right_until = _NEVER
        while True:
            rank = merged.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            if born[left] >= born[right]:
                if born[left] < 0:
                    return True
                left_until, left = left, halves[left][1]  # before that merge, only its right part was there
            else:
                right_until, right = right, halves[right][0]

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Add to ``last`` the last token of each prefix of ``data`` beyond ``len(last)`` bytes."""
        apart, known = self._apart, len(last)
        for end, (token, length) in self._endings.iter(data.decode("latin-1"), max(0, known + 1 - self.longest)):
            if end == len(last):  # else a longer token already ends here
                if length <= end:
                    pair = last[end - length], token
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self.fits(*pair)
                    if not fits:
                        continue
                last.append(token)
        if len(apart) > REMEMBERED_PAIRS:
            apart.clear()
        return last

    def read_back(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes stand for."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.bytes_of[last[end - 1]])
        return ids[::-1]

    def encode_piece(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        return self.read_back(self.extend(data, []))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    @cached_property
    def _tokens(self) -> pa.Array:
        """Each id's bytes, at the place of the id."""
        return pa.array(map(self.bytes_of.get, range(max(self.bytes_of) + 1)), pa.large_binary())

    def decode_packed(self, ids: bytes) -> bytes:
        """The bytes that little-endian unsigned 32-bit ids stand for."""
        if not ids:
            return b""
        tokens = self._tokens.take(pa.array(np.frombuffer(ids, "<u4")))
        if tokens.null_count:
            raise KeyError("an id is not in the vocabulary")
        _, offsets, data = tokens.buffers()
        return data[: np.frombuffer(offsets, np.int64)[len(tokens)]].to_pybytes()


class EditableText:
    """A text with its encoding, kept exact under appends and edits."""

    def __init__(self, pairs: BytePairs, text: str = "", split: str = SPLIT):
        self.pairs, self.text, self.reencoded = pairs, "", 0
        self._split = regex.compile(split)
        self._pieces: list[tuple[int, list[int]]] = []  # where a piece begins, last token of each of its prefixes
        self.append(text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of ``text[start:end]``.

        A piece depends on its own characters and two behind it.  Pieces that
        end earlier stay; from there on the text is split anew until a piece
        begins where one of the old ones behind the edit did.
        """
        old, shift = self._pieces, len(new) - (end - start)
        begins = [b for b, _ in old] + [len(self.text)]
        keep = 0
        while keep < len(old) and begins[keep + 1] + 2 <= start:
            keep += 1
        self.text = self.text[:start] + new + self.text[end:]
        behind = {b + shift: k for k, b in enumerate(begins[:-1]) if b >= end}
        pieces, at = old[:keep], begins[keep] if keep < len(old) else begins[-1]
        while at < len(self.text):
            if at in behind and at >= start + len(new):
                pieces += [(b + shift, last) for b, last in old[behind[at] :]]
                break
            piece = self._split.match(self.text, at)[0].encode()
            last = old[keep][1] if keep < len(old) and old[keep][0] == at else []
            same = len(os.path.commonprefix([self.pairs.decode(self.pairs.read_back(last)), piece]))
            pieces.append((at, self.pairs.extend(piece, last[:same])))
            self.reencoded += len(piece) - same
            at += len(piece.decode())
        self._pieces = pieces

    @property
    def ids(self) -> list[int]:
        return [t for _, last in self._pieces for t in self.pairs.read_back(last)]


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class _WordIds(dict):
    """Packed ids of words with the space before them, encoded when first asked for."""

    def __init__(self, pairs: BytePairs, split: str):
        self.pairs, self.find, self.pieces = pairs, regex.compile(split).findall, {}

    def pack(self, text: str) -> bytes:
        """Words differ by the signs around them more often than their pieces do, so pieces are remembered too."""
        packed = []
        for piece in self.find(text):
            ids = self.pieces.get(piece)
            if ids is None:
                ids = self.pieces[piece] = np.array(self.pairs.encode_piece(piece.encode()), "<u4").tobytes()
            packed.append(ids)
        if len(self.pieces) > CACHED_WORDS:
            self.pieces.clear()
        return b"".join(packed)

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.pack(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        first, *rest = split_words(text)
        ids = self.pack(first) + b"".join(map(self.__getitem__, rest))
        if len(self) > CACHED_WORDS:
            self.clear()
        return ids


@lru_cache(maxsize=2)
def _worker(vocabulary: bytes, split: str) -> _WordIds:
    return _WordIds(BytePairs(parse_ranks(vocabulary)), split)


class ByteCoder:
    """Column functions that encode and decode with one vocabulary file.

    The file is read once, on the machine that plans the job, and handed to
    the workers (a vocabulary is a few megabytes whatever the corpus).
    """

    def __init__(self, spark: SparkSession, ranks_file: str, split: str = SPLIT):
        with open(ranks_file, "rb") as f:
            shared = spark.sparkContext.broadcast(f.read())

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            known = _worker(shared.value, split)
            return pa.array((known.encode(t.as_py() or "") for t in texts), pa.binary())

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            pairs = _worker(shared.value, split).pairs
            return pa.array((pairs.decode_packed(i.as_py() or b"") for i in ids), pa.binary())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Token ids of a text, packed as little-endian unsigned 32-bit integers; a null text has none."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that packed ids stand for."""
        return self._decode(ids)


def encoded_documents(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, ``n_tokens``, packed ``ids`` and ``decoded`` bytes.

    Rows with a null or empty text have no tokens; repeated rows are each
    encoded; no other column of ``docs`` is read.
    """
    coder = ByteCoder(docs.sparkSession, ranks_file)
    encoded = docs.select(F.col(id_col), coder.encode(F.col(text_col)).alias("ids"))
    return encoded.select(
        id_col, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", coder.decode(F.col("ids")).alias("decoded")
    )


def document_encodings(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the decoded bytes."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encoded_documents(docs, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
