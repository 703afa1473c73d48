"""Byte-level BPE encoding and decoding by tree reduction.

Texts are taken apart and their encodings joined, on three levels:

* A text is a sequence of words, each with the single space before it. No piece of
  the split pattern reaches across the start of such a word, so that the tokens of a
  text are those of its words, one after the other.
* Short pieces that a batch of texts brings for the first time are encoded together, in
  arrays that hold one pair of each at a step.
* A long piece is encoded by halves and joined by encoding a growing window of
  tokens around the seam. A sequence of tokens is the encoding of its bytes exactly
  if each pair of neighbours encodes to itself, so the window may stop growing once
  the pairs at both of its ends do.

Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from sparkrisk.llm.words import held_by_worker
from sparkrisk.session import share_package

#: The published split pattern of this family of vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Here a piece of the pattern begins, whatever stands before.
WORD_START = re.compile(r" (?=\S)")
#: Documents that are encoded and returned together.
ROWS = 500
NO_RANK = 1 << 62


def parse_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Ranks of tokens, from lines of base64 bytes and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


class ByteBpe:
    """Encoder and decoder for one table of ranks, which are the ids as well. Tokens rank
    after the two that they are joined from, as in every trained table.

    ``leaf`` is the number of bytes up to which a piece is not halved, ``remember``
    the number of words and pairs that are remembered for speed. Neither affects results.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, leaf: int = 64, remember: int = 200_000):
        self.ranks, self.tokens = ranks, {i: b for b, i in ranks.items()}
        self.names = {i: str(i) for i in self.tokens}
        self.pieces = regex.compile(pattern).findall
        self.leaf, self.remember = leaf, remember
        self.known: dict[str, bytes] = {}  # ids of four bytes each
        self.pairs: dict[int, bool] = {}
        #: The two tokens that each is joined from; single bytes have none.
        self.halves: dict[int, tuple[int, int]] = {}
        joined = {b: i for b, i in ranks.items() if len(b) == 1}
        for token in sorted(self.tokens):
            data = self.tokens[token]
            for n in range(1, len(data)):
                left, right = joined.get(data[:n]), joined.get(data[n:])
                if left is not None and right is not None and self.stay_apart(left, right, token):
                    self.halves[token], joined[data] = (left, right), token
                    break
        keys = np.array([a << 32 | b for a, b in self.halves.values()], dtype=np.int64)
        order = np.argsort(keys)
        #: Pairs of tokens that are joined, in order, and the token that comes of each.
        self.seams, self.joins = np.append(keys[order], NO_RANK), np.append(np.array(list(self.halves), dtype=np.int64)[order], NO_RANK)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        #: Every beginning of a token, with the token if it is one itself, else -1.
        self.prefixes = {b[:n]: -1 for b in joined for n in range(1, len(b))} | joined
        #: The longest token that each begins with, apart from itself, or -1.
        self.shorter = {i: next((joined[b[:n]] for n in range(len(b) - 1, 0, -1) if b[:n] in joined), -1)
                        for b, i in joined.items()}

    def stay_apart(self, left: int, right: int, limit: int = NO_RANK) -> bool:
        """Whether no join of a rank below ``limit`` reaches across the seam of two tokens.
        Their own joins are undone, the last one first: one across the seam must not have
        come before any of them. Of equal ranks the leftmost is joined first."""
        rank, tokens, halves = self.ranks.get, self.tokens, self.halves.get
        while rank(tokens[left] + tokens[right], NO_RANK) >= limit:
            a, b = halves(left), halves(right)
            if a and (left > right or not b):
                limit, left = left, a[1]
            elif b:
                limit, right = right + 1, b[0]
            else:
                return True
        return False

    def settled(self, left: int, right: int) -> bool:
        """Whether two tokens stand side by side in the encoding of their bytes."""
        pair = left << 32 | right
        ok = self.pairs.get(pair)
        if ok is None:
            if len(self.pairs) >= self.remember:
                self.pairs.clear()
            ok = self.pairs[pair] = self.stay_apart(left, right)
        return ok

    def match(self, data: bytes, start: int) -> int:
        """The longest token at ``start``."""
        found, known = -1, self.prefixes.get
        for end in range(start + 1, len(data) + 1):
            token = known(data[start:end])
            if token is None:
                break
            if token >= 0:
                found = token
        return found

    def encode_leaf(self, data: bytes) -> list[int]:
        """The one sequence of tokens whose neighbours are all settled, found by
        taking the longest token and stepping back where none fits."""
        out: list[int] = []
        at, dead, token = 0, set(), self.match(data, 0)
        while at < len(data):
            if token >= 0:
                end = at + len(self.tokens[token])
                if end not in dead and (not out or self.settled(out[-1], token)):
                    out.append(token)
                    at = end
                    token = self.match(data, at)
                else:
                    token = self.shorter[token]
            else:
                dead.add(at)
                token = out.pop()
                at -= len(self.tokens[token])
                token = self.shorter[token]
        return out

    def encode_bytes(self, data: bytes) -> list[int]:
        if len(data) <= self.leaf:
            return self.encode_leaf(data)
        middle = len(data) // 2
        return self.join_tokens(self.encode_bytes(data[:middle]), self.encode_bytes(data[middle:]))

    def join_tokens(self, left: list[int], right: list[int]) -> list[int]:
        if self.settled(left[-1], right[0]):
            return left + right
        a = b = 1
        while True:
            kept, rest = left[:-a], right[b:]
            window = self.encode_leaf(self.decode(left[-a:] + right[:b]))
            before = not kept or self.settled(kept[-1], window[0])
            after = not rest or self.settled(window[-1], rest[0])
            if before and after:
                return kept + window + rest
            a, b = a if before else 2 * a, b if after else 2 * b

    def ranked(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens that pairs are joined to, or NO_RANK."""
        pairs = left << 32 | right
        at = np.searchsorted(self.seams, pairs)
        return np.where(self.seams[at] == pairs, self.joins[at], NO_RANK)

    def join_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of many short pieces, four bytes each. Every step joins the pair of lowest rank in each
        of them, the leftmost of equal ones, until none is left."""
        sizes, piece = np.array(list(map(len, pieces))), np.arange(len(pieces))
        tokens = self.bytes[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        rank = np.append(self.ranked(tokens[:-1], tokens[1:]), NO_RANK)
        rank[np.cumsum(sizes) - 1] = NO_RANK
        done = []
        while len(piece):
            starts = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(rank, starts)
            going = best < NO_RANK
            if not going.all():
                kept = np.repeat(going, sizes)
                done.append((np.repeat(piece[~going], sizes[~going]), tokens[~kept]))
                tokens, rank, piece, sizes, best = tokens[kept], rank[kept], piece[going], sizes[going], best[going]
                if not len(piece):
                    break
            hits = np.flatnonzero(rank == np.repeat(best, sizes))
            owner = np.repeat(np.arange(len(piece)), sizes)[hits]
            at = hits[np.append(True, owner[1:] != owner[:-1])]
            tokens[at] = best
            kept = np.ones(len(tokens), dtype=bool)
            kept[at + 1] = False
            sizes = sizes - 1
            tokens, rank, at = tokens[kept], rank[kept], at - np.arange(len(at))
            ends = np.cumsum(sizes)
            rank[at] = np.where(at + 1 < ends, self.ranked(tokens[at], tokens[np.minimum(at + 1, len(tokens) - 1)]), NO_RANK)
            before = at[at > ends - sizes] - 1
            rank[before] = self.ranked(tokens[before], tokens[before + 1])
        owner, tokens = (np.concatenate(part) for part in zip(*done, strict=True))
        ids = tokens[np.argsort(owner, kind="stable")].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(pieces)))).tolist()
        return [ids[a:b] for a, b in pairwise([0, *ends])]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids, four bytes each, of texts that are split into pieces each on its own."""
        pieces = [[p.encode() for p in self.pieces(word)] for word in words]
        short = list({p for own in pieces for p in own if len(p) <= self.leaf and p not in self.ranks})
        found = dict(zip(short, self.join_pieces(short), strict=True)) if short else {}

        def ids(piece: bytes) -> bytes:
            whole = self.ranks.get(piece)
            if whole is None:
                return found.get(piece) or np.array(self.encode_bytes(piece), dtype=np.int32).tobytes()
            return whole.to_bytes(4, sys.byteorder)
        return [b"".join(map(ids, own)) for own in pieces]

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """The ids of every text. Words that are new are encoded together. Where too many
        are remembered, only those stay that occur again here."""
        split = [WORD_START.split(text) for text in texts]
        words = set().union(*(own[1:] for own in split))
        if len(self.known) >= self.remember:
            self.known = {w: self.known[w] for w in words if w in self.known}
        known = self.known
        fresh = [w for w in words if w not in known]
        known.update(zip(fresh, self.encode_words([" " + w for w in fresh]), strict=True))
        first = self.encode_words([own[0] for own in split])
        out = [np.frombuffer(b"".join([start, *map(known.__getitem__, own[1:])]), dtype=np.int32).tolist()
               for start, own in zip(first, split, strict=True)]
        for word in fresh:
            if len(word) > 32:
                del known[word]
        return out

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def rank_file(spark: SparkSession, path: str):
    """The lines of a rank file as a broadcast; such files list some ten thousand
    tokens, whatever the data."""
    share_package(spark)
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _encoder(lines) -> ByteBpe:
    key = hashlib.md5(lines.value, usedforsecurity=False).hexdigest()
    return held_by_worker(key, lambda: ByteBpe(parse_ranks(lines.value.splitlines())))


def _parts(texts: list[str | None]) -> Iterator[list[str]]:
    """``ROWS`` texts at a time; null ones are empty."""
    for first in range(0, len(texts), ROWS):
        yield [t or "" for t in texts[first:first + ROWS]]


def with_tokens(docs: DataFrame, ranks: str, text: str = "text", out: str = "tokens") -> DataFrame:
    """``docs`` with the ids of every whole text in the column ``out``. ``ranks`` is
    the path of a rank file. Null and empty texts have no tokens."""
    lines = rank_file(docs.sparkSession, ranks)

    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _encoder(lines)
        for batch in texts:
            yield pd.Series([ids for part in _parts(batch.to_list()) for ids in bpe.encode_all(part)], dtype=object)

    return docs.withColumn(out, encode(F.col(text)))


def with_text(docs: DataFrame, ranks: str, tokens: str = "tokens", out: str = "text") -> DataFrame:
    """``docs`` with the text decoded from the ids in ``tokens``, in the column ``out``.
    Bytes that are no valid UTF-8 become replacement characters."""
    lines = rank_file(docs.sparkSession, ranks)

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _encoder(lines)
        for batch in ids:
            yield pd.Series([None if x is None else bpe.decode(x).decode(errors="replace") for x in batch], dtype=object)

    return docs.withColumn(out, decode(F.col(tokens)))


def token_table(docs: DataFrame, ranks: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs``, the ids of every whole text in ``tokens``, and in
    ``exact`` whether they decode to it. A null text counts as empty. Rows come back in small
    batches, so that workers hold the ids of few documents."""
    lines = rank_file(docs.sparkSession, ranks)
    schema = StructType([*docs.select(*keep).schema.fields, StructField("tokens", ArrayType(IntegerType())),
                         StructField("exact", BooleanType())])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(lines)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                *kept, texts = part.columns
                texts = [t or "" for t in texts.to_pylist()]
                ids = bpe.encode_all(texts)
                exact = [bpe.decode(i) == t.encode() for i, t in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(ids, pa.list_(pa.int32())), pa.array(exact, pa.bool_())], schema.names)

    return docs.select(*keep, F.col(text).alias("text")).mapInArrow(encode, schema)


def document_tokens(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Tokens of every document: their number, a digest of the ids and a digest of
    the text decoded from them. ``ranks`` defaults to ``byte_bpe_50k.tiktoken`` in
    the folder that the environment variable TOKENIZER_DIR names."""
    lines = rank_file(spark, ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

    def digest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _encoder(lines)
        for rows in batches:
            out = []
            for part in _parts(rows["text"].to_list()):
                out += [(len(ids), hashlib.sha256(" ".join(map(bpe.names.__getitem__, ids)).encode()).hexdigest(),
                         hashlib.sha256(bpe.decode(ids)).hexdigest()) for ids in bpe.encode_all(part)]
            yield pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256"]) \
                .assign(doc_id=rows["doc_id"].to_numpy())

    return spark.read.parquet(f"{data_dir}/documents.parquet") \
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .mapInPandas(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
