"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

The leaves of the tree are the pairs of neighbouring symbols in a piece of
text; every node holds the lowest rank below it, the leftmost at ties.  The root
is the next merge.  A merge changes three leaves, each in logarithmic time, so
a piece of n bytes takes n log n steps however long it is.  Short pieces, which
most are, have their trees side by side in arrays and merge together, each its
own next pair.  The vocabulary is an existing tokenizer's file; nothing is
trained here.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import arrays
from orderlens.llm.storage import text_session

#: How byte-level tokenizers of this family split text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose tokens are remembered by each worker, before those of one more batch.
REMEMBERED = 200_000
#: Bytes up to which pieces merge together, and how many do so at a time.
SHORT_PIECE = 64
TOGETHER = 1 << 13


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PairTree:
    """Merges one piece of text, given the rank and result of each pair of symbols."""

    def __init__(self, symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> None:
        self.symbols, self.merges, self.size = symbols, merges, len(symbols)
        self.before, self.after = list(range(-1, self.size - 1)), list(range(1, self.size + 1))
        self.never = 1 << 62
        # A node is rank * size + place, so the smallest is the lowest rank and then the leftmost.
        self.nodes = [self.never] * self.size + [self._leaf(i) for i in range(self.size)]
        for i in range(self.size - 1, 0, -1):
            self.nodes[i] = min(self.nodes[2 * i], self.nodes[2 * i + 1])

    def _leaf(self, place: int) -> int:
        after = self.after[place]
        found = self.merges.get((self.symbols[place], self.symbols[after])) if after < self.size else None
        return self.never if found is None else found[0] * self.size + place

    def _update(self, place: int, value: int) -> None:
        nodes, i = self.nodes, place + self.size
        nodes[i] = value
        while i > 1:
            i >>= 1
            nodes[i] = min(nodes[2 * i], nodes[2 * i + 1])

    def merged(self) -> list[int]:
        while self.size > 1 and self.nodes[1] < self.never:
            place = self.nodes[1] % self.size
            gone = self.after[place]
            self.symbols[place] = self.merges[self.symbols[place], self.symbols[gone]][1]
            self.after[place] = self.after[gone]
            if self.after[gone] < self.size:
                self.before[self.after[gone]] = place
            self._update(gone, self.never)
            self._update(place, self._leaf(place))
            if self.before[place] >= 0:
                self._update(self.before[place], self._leaf(self.before[place]))
        out, place = [], 0
        while place < self.size:
            out.append(self.symbols[place])
            place = self.after[place]
        return out


class PairTrees:
    """Merges many short pieces of text at once: one :class:`PairTree` for each, as rows of the same arrays."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]) -> None:
        self.none = 1 + max((max(*pair, made) for pair, (_, made) in merges.items()), default=255)  # stands where no symbol is
        found = sorted((a * (self.none + 1) + b, rank, made) for (a, b), (rank, made) in merges.items())
        # The last entry is one that no pair has.
        self.pairs, self.ranks, self.made = np.array([*found, ((self.none + 1) ** 2, 0, 0)], np.int64).T.copy()
        self.never = 1 << 62

    def _leaves(self, first: np.ndarray, second: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
        """Rank and place of each pair as one number, and below them where the pair stands in the table."""
        pair = first * (self.none + 1) + second
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, (self.ranks[at] * width + places) * len(self.pairs) + at, self.never)

    def merged(self, pieces: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols left of pieces that follow each other in one array, and how many are left of each."""
        count, width = len(lengths), 1 << (int(lengths.max()) - 1).bit_length()
        symbols = np.full((count, width + 1), self.none)
        symbols[np.arange(width + 1) < lengths[:, None]] = pieces
        nodes = np.full((count, 2 * width), self.never)
        nodes[:, width:] = self._leaves(symbols[:, :-1], symbols[:, 1:], np.arange(width), width)
        for i in range(width - 1, 0, -1):
            nodes[:, i] = np.minimum(nodes[:, 2 * i], nodes[:, 2 * i + 1])
        before, after = (np.tile(np.arange(width + 1) + step, (count, 1)) for step in (-1, 1))
        rows = np.arange(count)
        while len(rows := rows[nodes[rows, 1] < self.never]):
            place, at = np.divmod(nodes[rows, 1], len(self.pairs))
            place %= width
            gone = after[rows, place]
            later = after[rows, gone]
            symbols[rows, place], symbols[rows, gone] = self.made[at], self.none
            after[rows, place], before[rows, later] = later, place
            earlier = np.where(before[rows, place] < 0, place, before[rows, place])
            nodes[rows, width + gone] = self.never
            for changed in (place, earlier):
                nodes[rows, width + changed] = self._leaves(symbols[rows, changed], symbols[rows, after[rows, changed]], changed, width)
            three, up = np.tile(rows, 3), width + np.concatenate([gone, place, earlier])
            while up[0] > 1:
                up >>= 1
                nodes[three, up] = np.minimum(nodes[three, 2 * up], nodes[three, 2 * up + 1])
        left = symbols != self.none
        return symbols[left], left.sum(axis=1)


class BytePairs:
    """A byte-level vocabulary file (JSON with ``model.vocab`` and ``model.merges``)."""

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        vocabulary, of_character = parsed["model"]["vocab"], printable_bytes()
        pairs = [x.split(" ") if isinstance(x, str) else x for x in parsed["model"]["merges"]]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.bytes_to_ids = [0] * 256
        for character, byte in of_character.items():
            self.bytes_to_ids[byte] = vocabulary[character]
        self.added = {x["content"]: x["id"] for x in parsed.get("added_tokens", [])}
        self.texts = {i: bytes(of_character[c] for c in token) for token, i in vocabulary.items() if token not in self.added}
        self.texts |= {i: token.encode() for token, i in self.added.items()}
        self.split = regex.compile(PIECES)
        self.between = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.trees, self.known = PairTrees(self.merges), {}

    def _pieces(self, text: str) -> list[str]:
        if self.between and self.between.search(text):
            return [piece for i, x in enumerate(self.between.split(text)) for piece in ([x] if i % 2 else self.split.findall(x))]
        return self.split.findall(text)

    def _merge(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each piece with its token ids, as the bytes of 32-bit numbers."""
        pieces = sorted(pieces, key=len)  # so that those merged together are about as long
        ids, data = np.array(self.bytes_to_ids), list(map(str.encode, pieces))
        short = [i for i, x in enumerate(data) if len(x) <= SHORT_PIECE]
        for low in range(0, len(short), TOGETHER):
            some = short[low : low + TOGETHER]
            joined = np.frombuffer(b"".join([data[i] for i in some]), np.uint8)
            merged, left = self.trees.merged(ids[joined], np.array([len(data[i]) for i in some]))
            tokens, ends = merged.astype(np.int32).tobytes(), np.cumsum(4 * left).tolist()
            yield from ((pieces[i], tokens[a:b]) for i, a, b in zip(some, [0, *ends], ends))
        for piece, x in zip(pieces, data):
            if len(x) > SHORT_PIECE:
                yield piece, np.array(PairTree(ids[np.frombuffer(x, np.uint8)].tolist(), self.merges).merged(), np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        pieces = [self._pieces(x) for x in texts]
        if not self.known or len(self.known) > REMEMBERED:
            # Between added tokens no piece equals one of them, so all can be looked up in one place.
            self.known = {token: np.int32(i).tobytes() for token, i in self.added.items()}
        self.known |= self._merge(list(set(chain.from_iterable(pieces)).difference(self.known)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, x)), np.int32) for x in pieces]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(2)
def _vocabulary(definition: str) -> BytePairs:
    return BytePairs(definition)


def _shared(df: DataFrame, tokenizer_file: str):
    """The vocabulary file (a few MB, whatever the corpus) for every worker."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return text_session(df).sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", check: bool = False) -> DataFrame:
    """Token ids of every text: the id column and ``ids`` (array of int), one row per input row.

    With ``check``, ``decoded`` holds the text that the ids stand for, worked out
    in the same pass, so a worker needs the vocabulary once.  A null or empty
    text has no tokens.  Strings of special tokens within a text become those
    tokens.  Other columns are ignored, whatever their names.
    """
    definition = _shared(docs, tokenizer_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition.value)
        for batch in arrays.regrouped(batches):
            ids = vocabulary.encode([x or "" for x in batch["text"].to_pylist()])
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            columns = {"id": batch["id"], "ids": pa.ListArray.from_arrays(offsets, values)}
            if check:
                columns["decoded"] = pa.array([vocabulary.decode(x.tolist()) for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encoded, f"id {kind}, ids array<int>" + ", decoded string" * check).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """Add the text that each list of token ids stands for; null stays null.  All other columns are kept."""
    definition = _shared(encoded, tokenizer_file)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(definition.value)
        for batch in batches:
            yield batch.map(lambda ids: None if ids is None else vocabulary.decode(ids.tolist()))

    return encoded.withColumn(out_col, decoded(F.col(ids_col)))
