"""Benchmark items inside documents, found with fingerprints of item-sized windows.

Every item and every window of the same size in a document gets a SimHash: one
bit per sum of its weighted five-word shingles.  A multi-index over blocks of
bits returns all items within the Hamming radius: two fingerprints that differ
in at most ``RADIUS`` bits differ in at most ``RADIUS // BLOCKS`` bits of some
block.  Those candidates are compared exactly, by shared shingles: once with each
shingle weighing the same, and once with those that many items share weighing
less.  The higher value counts, so neither a changed common passage nor a changed
question hides an item.  Windows whose shingles cannot reach the asked similarity
with any item are passed over, which leaves the result as it is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm import arrays
from orderlens.llm.storage import stored, text_session

BLOCKS = 8
#: Differing bits of 64.  Windows of similarity 0.8 differ in about ten, unrelated ones in 32.
RADIUS = 23
#: Items that are held in memory at a time; more are searched in further passes.
ITEMS_PER_PASS = 20_000
LEAKS = "array<struct<item_id:bigint,similarity:double,first_word:int,n_words:int>>"
_LEAK_TYPE = pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int32()), ("n_words", pa.int32())])


def _signs(shingles: np.ndarray) -> np.ndarray:
    return np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1)


class BlockIndex:
    """Fingerprints by the value of each of their eight bytes."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        self.fingerprints = fingerprints
        values = np.arange(256, dtype=np.uint8)
        near = np.bitwise_count(values[:, None] ^ values) <= RADIUS // BLOCKS
        self.by_block = [[np.flatnonzero(near[value][fingerprints[:, block]]) for value in range(256)] for block in range(BLOCKS)]

    def within_radius(self, fingerprint: np.ndarray) -> np.ndarray:
        found = np.unique(np.concatenate([own[value] for own, value in zip(self.by_block, fingerprint.tolist())]))
        return found[np.bitwise_count(self.fingerprints[found] ^ fingerprint).sum(axis=1) <= RADIUS]


def _item_shingles(texts: pa.Array, shingle_words: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Place, words per shingle and shingles of each text that has words."""
    data, offsets = arrays.text_bytes(texts)
    _, _, hashes, first = arrays.words(data, offsets, lower=True, between=arrays.NO_LETTER)
    for i, (low, high) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if high > low:
            width = min(shingle_words, high - low)  # a shorter item is one shingle
            yield i, width, arrays.mix(arrays.window_hashes(hashes[low:high], width))


def shared_shingles(texts: DataFrame, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several of all items hold, sorted, and the number of those items."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.unique(x) for _, _, x in _item_shingles(batch.column(0), shingle_words)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *own]).view(np.int64))], ["shingle"])

    counted = texts.mapInArrow(distinct, "shingle long").groupBy("shingle").agg(F.count(F.lit(1)).alias("items")).where("items > 1").toArrow()
    shingles = counted["shingle"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], counted["items"].to_numpy()[order]


class Items:
    """Benchmark items prepared for the search; ``shared`` is what :func:`shared_shingles` gives for the whole benchmark."""

    def __init__(self, ids: list[int], texts: list[str], shingle_words: int, similarity: float, shared: tuple[np.ndarray, np.ndarray]) -> None:
        self.similarity, self.ids = similarity, []
        self.shingles: list[Counter] = []
        shapes = []
        for i, width, own in _item_shingles(pa.array(texts, pa.string()), shingle_words):
            self.ids.append(ids[i])
            self.shingles.append(Counter(own.tolist()))
            shapes.append((width, len(own)))
        self.weights = dict(zip(shared[0].tolist(), (1 / shared[1]).tolist()))  # what many items share tells little; others weigh 1
        self.known = np.union1d(np.array([x for own in self.shingles for x in own], np.uint64), shared[0])
        self.known_weights = np.ones(len(self.known))
        self.known_weights[np.searchsorted(self.known, shared[0])] = 1 / shared[1]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known >> np.uint64(44)] = True
        self.totals = np.array([sum(self.weights.get(x, 1.0) * n for x, n in own.items()) for own in self.shingles])
        self.by_shape = {}
        for shape in set(shapes):
            own = np.array([n for n, s in enumerate(shapes) if s == shape])
            theirs = np.isin(self.known, np.array([x for n in own for x in self.shingles[n]], np.uint64))
            # Without shared shingles in the items, the weighted similarity is never below the plain one.
            searches = []
            for weighted in (True, False) if self.known_weights[theirs].min() < 1 else (True,):
                prints = [self._sums(np.array(list(self.shingles[n].elements()), np.uint64), weighted).sum(axis=0) for n in own]
                searches.append((weighted, float(self.totals[own].min()) if weighted else shape[1], BlockIndex(_fingerprints(np.array(prints)))))
            self.by_shape[shape] = own, theirs, searches

    def _weights(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weight of each shingle, and whether an item has it."""
        known = np.zeros(len(shingles), bool)
        some = np.flatnonzero(self.maybe[shingles >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.known, shingles[some]), len(self.known) - 1)
        same = self.known[place] == shingles[some]
        known[some[same]] = True
        weights = np.ones(len(shingles))
        weights[some[same]] = self.known_weights[place[same]]
        return weights, known

    def _sums(self, shingles: np.ndarray, weighted: bool) -> np.ndarray:
        return _signs(shingles) * self._weights(shingles)[0][:, None] if weighted else _signs(shingles)

    def _compare(self, item: int, window: list[int]) -> float:
        """Shared over joint shingles of an item and a window, by number or by weight, whichever is more."""
        ours, theirs = self.shingles[item], Counter(window)
        both = {x: min(n, ours[x]) for x, n in theirs.items() if x in ours}
        number, weight = sum(both.values()), sum(self.weights.get(x, 1.0) * n for x, n in both.items())
        plain = number / (ours.total() + len(window) - number)
        return max(plain, weight / (self.totals[item] + sum(self.weights.get(x, 1.0) * n for x, n in theirs.items()) - weight))

    def search(self, hashes: np.ndarray, first: np.ndarray) -> dict[int, dict[int, tuple]]:
        """For documents given by their words' hashes: the best window of each item found, by document."""
        found: dict[int, dict[int, tuple]] = {}
        for width in {w for w, _ in self.by_shape}:
            sizes = np.diff(first) - width + 1
            shingles = arrays.mix(arrays.window_hashes(hashes, width))
            if not len(shingles):
                continue
            weights, known = self._weights(shingles)
            if not known.any():
                continue
            hits = np.flatnonzero(known)
            place = np.searchsorted(self.known, shingles[hits])
            whole = {True: np.concatenate([[0.0], np.cumsum(weights)]), False: np.arange(len(shingles) + 1)}
            for (own_width, count), (items, theirs, searches) in self.by_shape.items():
                own_hits = hits[theirs[place]] if own_width == width else hits[:0]
                if not len(own_hits):
                    continue
                for weighted, least, index in searches:
                    # An alike window shares the asked part of its own weight, and of the item's, with items of its size.
                    shared = np.zeros(len(shingles) + 1)
                    shared[own_hits + 1] = weights[own_hits] if weighted else 1
                    np.cumsum(shared, out=shared)
                    starts = np.flatnonzero(shared[count:] - shared[:-count] >= self.similarity * least - 1e-6)
                    short = np.flatnonzero((sizes > 0) & (sizes < count))  # documents shorter than the item are one window
                    starts, ends = np.append(starts, first[short]), np.append(starts + count, first[short] + sizes[short])
                    both = shared[ends] - shared[starts]
                    alike = (both >= self.similarity * least - 1e-6) & (both >= self.similarity * (whole[weighted][ends] - whole[weighted][starts]) - 1e-6)
                    starts, ends = starts[alike], ends[alike]
                    document = np.searchsorted(first, starts, "right") - 1
                    inside = ends + width - 1 <= first[document + 1]
                    for start, end, doc in zip(starts[inside].tolist(), ends[inside].tolist(), document[inside].tolist()):
                        own = shingles[start:end]
                        fingerprint = _fingerprints(self._sums(own, weighted).sum(axis=0, keepdims=True))[0]
                        for item in items[index.within_radius(fingerprint)].tolist():
                            value = self._compare(item, own.tolist())
                            best = found.setdefault(doc, {})
                            if value >= self.similarity - 1e-9 and value > best.get(item, (0,))[0]:
                                best[item] = (value, int(start - first[doc]), end - start + width - 1)
        return found


def with_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", out_col: str = "leaks", item_id_col: str = "item_id", item_text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Add the benchmark items that each text holds: a list of item, similarity and place (first word, words).

    Texts are compared by their words: runs of letters and digits, A-Z
    lower-cased.  An item is reported once per document, at its best window:
    as many words as the item has, or the whole text if that is shorter.

    Null and empty texts hold nothing; items without words are found nowhere;
    items with the same text are all reported.  All columns are kept, and
    one that is already named ``out_col`` is replaced.  More than
    ``ITEMS_PER_PASS`` items are searched in passes, and each pass's findings
    are written before the next: memory holds the items of one pass, besides
    the shingles that several items share.
    """
    spark = text_session(docs)
    shared = shared_shingles(items.select(F.col(item_text_col).cast("string")), shingle_words)
    rows = items.select(F.col(item_id_col).cast("long"), F.col(item_text_col).cast("string")).toLocalIterator()

    def searched(own: list, text: Column):
        """The search for these items as a column, and the broadcast that it reads."""
        known = spark.sparkContext.broadcast(Items([r[0] for r in own], [r[1] or "" for r in own], shingle_words, similarity, shared))

        @F.arrow_udf(LEAKS)
        def search(texts: pa.Array) -> pa.Array:
            out: list[list] = [[] for _ in range(len(texts))]
            data, offsets = arrays.text_bytes(texts)
            for low, high in arrays.blocks(offsets) if known.value.ids else ():
                _, _, hashes, first = arrays.words(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], lower=True, between=arrays.NO_LETTER)
                for doc, best in known.value.search(hashes, first).items():
                    out[low + doc] = [dict(zip(_LEAK_TYPE.names, (known.value.ids[i], *best[i]))) for i in sorted(best)]
            return pa.array(out, pa.list_(_LEAK_TYPE))

        return search(text.cast("string")), known

    own, more = list(islice(rows, ITEMS_PER_PASS)), list(islice(rows, ITEMS_PER_PASS))
    if not more:
        return docs.withColumn(out_col, searched(own, F.col(text_col))[0])

    numbered = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "searched-texts")
    passes = []
    while own:
        leaks, known = searched(own, F.col(f"doc.{text_col}"))
        passes.append(stored(numbered.select("row", leaks.alias("leaks")).where(F.size("leaks") > 0), "leaks"))
        known.destroy()
        own, more = more, list(islice(rows, ITEMS_PER_PASS))
    found = reduce(DataFrame.union, passes).groupBy("row").agg(F.sort_array(F.flatten(F.collect_list("leaks"))).alias("leaks"))
    every = F.coalesce("leaks", F.array().cast(LEAKS))
    return numbered.join(found, "row", "left").select(F.col("doc").withField(f"`{out_col}`", every).alias("doc")).select("doc.*")
