"""Group spelling variants: words of a corpus that differ by one character.

The vocabulary is scanned in sorted order, where words with a common beginning
stand together.  For each word, the rows of the edit matrix (cut to the band of
one edit) are worked out once for a beginning and hold for all words that share
it; as soon as a beginning is more than one edit away, all its words are passed
over.

One edit leaves the first or the second half of a word as it is.  So the sorted
vocabulary is searched for words with an equal first half, and the vocabulary
of reversed words for the others.  Both are cut into slices of bounded size, and
a word is sent only to the slices that can hold such words.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import arrays
from orderlens.llm.storage import stored

#: Words in a slice of the sorted vocabulary.
SLICE_WORDS = 50_000
#: Words looked up at a time within a slice.
SEARCHED_TOGETHER = 10_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LAST = "\U0010ffff"


def word_counts(docs: DataFrame, text_col: str = "text", shortest: int = 7, least: int = 2) -> DataFrame:
    """``word`` and ``n``, its occurrences: runs of Latin letters (A-Z lower-cased) of ``shortest`` characters or more.

    Words with fewer than ``least`` occurrences are left out; null texts have no words.
    """
    lower = F.translate(F.col(text_col).cast("string"), CAPITALS, CAPITALS.lower())
    runs = F.regexp_extract_all(lower, F.lit(f"[a-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


class Letters:
    """Words as one array of code points, with -1 beyond their ends."""

    def __init__(self, words: list[str]) -> None:
        self.length = np.array([len(w) for w in words], np.int64)
        self.data = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
        self.start = np.cumsum(self.length) - self.length

    def at(self, word: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        inside = (place >= 0) & (place < self.length[word])
        return np.where(inside, self.data[np.where(inside, self.start[word] + place, 0)], -1)


def shared_beginnings(letters: Letters) -> np.ndarray:
    """For each word, the number of characters that it shares with the word before it."""
    shared, place = np.zeros(len(letters.length), np.int64), 0
    left = np.arange(1, len(shared))
    while len(left):
        own = letters.at(left, place)
        left = left[(own >= 0) & (own == letters.at(left - 1, place))]
        place += 1
        shared[left] = place
    return shared


def near_words(listed: list[str], looked_up: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place in ``looked_up``, place in ``listed``) of words one edit apart whose first halves are searched alike.

    ``listed`` is sorted.  A pair is found if the words begin with the same
    (length - 1) // 2 characters of the looked-up word, and perhaps otherwise.
    """
    words, queries = Letters(listed), Letters(looked_up)
    shared = shared_beginnings(words)
    by_depth = np.argsort(shared[1:], kind="stable") + 1
    depths = shared[by_depth]
    begin = (queries.length - 1) // 2
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2]
    low = np.array([bisect_left(listed, q[:b]) for q, b in zip(looked_up, begin.tolist())], np.int64)
    high = np.array([bisect_right(listed, q[:b] + LAST) for q, b in zip(looked_up, begin.tolist())], np.int64)
    own = np.array([bisect_left(listed, q) for q in looked_up], np.int64)
    query, waiting = np.flatnonzero(high > low), np.zeros(0, np.int64)
    first = query[np.argsort(begin[query], kind="stable")]
    # The rows of the matrix: edits after one character less, as many and one more of the looked-up word.
    state = [np.zeros(0, np.int64)] * 3 + [np.zeros((0, 3), np.int8)]
    depth = int(begin[first[0]]) if len(first) else 0
    while len(first) or len(state[0]):
        upto = int(np.searchsorted(begin[first], depth, "right"))
        waiting, first = first[:upto], first[upto:]
        q, lo, hi = (np.concatenate([a, b]) for a, b in zip(state[:3], (waiting, low[waiting], high[waiting])))
        rows = np.concatenate([state[3], np.tile(np.array([[1, 0, 1]], np.int8), (len(waiting), 1))])
        # A beginning that only the looked-up word itself has leads to nothing else.
        alone = (hi - lo == 1) & (lo == own[q])
        alone[alone] = [listed[i] == looked_up[j] for i, j in zip(lo[alone].tolist(), q[alone].tolist())]
        q, lo, hi, rows = q[~alone], lo[~alone], hi[~alone], rows[~alone]
        # Every beginning goes on with each next character that occurs after it.
        borders = by_depth[np.searchsorted(depths, depth) : np.searchsorted(depths, depth, "right")]
        left, right = np.searchsorted(borders, lo, "right"), np.searchsorted(borders, hi)
        count = right - left + 1
        parent = np.repeat(np.arange(len(q)), count)
        nth = np.arange(len(parent)) - np.repeat(np.cumsum(count) - count, count)
        edges = np.append(borders, 0)
        child = np.where(nth == 0, lo[parent], edges[left[parent] + nth - 1])
        end = np.where(nth == count[parent] - 1, hi[parent], edges[np.minimum(left[parent] + nth, len(borders))])
        q, rows = q[parent], rows[parent]
        letter = words.at(child, depth)
        before, same, after = rows.T
        less = np.minimum(before + (queries.at(q, depth - 1) != letter), same + 1)
        equal = np.minimum(np.minimum(same + (queries.at(q, depth) != letter), after + 1), less + 1)
        more = np.minimum(after + (queries.at(q, depth + 1) != letter), equal + 1)
        rows = np.minimum(np.stack([less, equal, more], 1), 2).astype(np.int8)
        depth += 1
        longer = queries.length[q] - depth
        ends = (letter >= 0) & (words.length[child] == depth) & (np.abs(longer) <= 1)
        ends[ends] = rows[ends, longer[ends] + 1] == 1
        found.append((q[ends], child[ends]))
        going = (letter >= 0) & (rows.min(1) <= 1) & (longer >= -1)
        state = [q[going], child[going], end[going], rows[going]]
        if not len(state[0]) and len(first):
            depth = int(begin[first[0]])
    return tuple(np.concatenate(x) for x in zip(*found))


def _same_first_half(a: str, b: str) -> bool:
    half = min(len(a), len(b)) // 2
    return a[:half] == b[:half]


def _search(table: pa.Table) -> pa.Table:
    """For each word sent to a slice, the number of near words in it and the most frequent one."""
    backward = table["backward"][0].as_py()
    turned = (lambda w: w[::-1]) if backward else (lambda w: w)
    table = table.sort_by("key")
    keys, counts, listed = table["key"].to_pylist(), table["n"].to_numpy(), table["listed"].to_numpy()
    in_slice = np.flatnonzero(listed)
    words = [keys[i] for i in in_slice.tolist()]
    out: dict[str, list] = {"word": [], "n_near": [], "near_n": [], "near": []}
    for start in range(0, len(keys), SEARCHED_TOGETHER):
        queries = keys[start : start + SEARCHED_TOGETHER]
        best: dict[int, tuple[int, int, str]] = {}
        for q, i in zip(*(x.tolist() for x in near_words(words, queries))):
            word, near = turned(queries[q]), turned(words[i])
            if _same_first_half(word, near) != backward:
                n, (total, most, which) = int(counts[in_slice[i]]), best.get(q, (0, 0, ""))
                better = n > most or n == most and near < which
                best[q] = (total + 1, n, near) if better else (total + 1, most, which)
        for q, (total, n, near) in best.items():
            for name, value in zip(out, (turned(queries[q]), total, n, near)):
                out[name].append(value)
    return pa.table(out, pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())]))


def _dealt(words: DataFrame, backward: bool, slices: int) -> DataFrame:
    """Every word in its slice of the sorted vocabulary, and in the others that may hold words with an equal first half."""
    key = F.reverse("word") if backward else F.col("word")
    placed = stored(words.select(key.alias("key"), "n").repartitionByRange(slices, "key").withColumn("slice", F.spark_partition_id()), "vocabulary")
    # Two words for each slice, so this grows with a small fraction of the vocabulary.
    borders = sorted(map(tuple, placed.groupBy("slice").agg(F.min("key"), F.max("key")).select("slice", "min(key)", "max(key)").collect()))
    shared = words.sparkSession.sparkContext.broadcast(borders)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, lows, highs = zip(*shared.value) if shared.value else ((), (), ())
        for batch in batches:
            rows, slices = [], []
            for i, (key, own) in enumerate(zip(batch["key"].to_pylist(), batch["slice"].to_pylist())):
                half = key[: (len(key) - 1) // 2]
                for at in range(bisect_left(highs, half), bisect_right(lows, half + LAST)):
                    if numbers[at] == own or may_hold(key, lows[at], highs[at]):
                        rows.append(i)
                        slices.append(numbers[at])
            rows = np.array(rows, np.int64)
            taken = batch.take(pa.array(rows))
            listed = taken["slice"].to_numpy() == np.array(slices, np.int32) if len(rows) else np.zeros(0, bool)
            yield pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), taken["key"], taken["n"], pa.array(listed, pa.bool_())], ["slice", "key", "n", "listed"])

    return placed.mapInArrow(dealt, "slice int, key string, n long, listed boolean").withColumn("backward", F.lit(backward))


def may_hold(word: str, low: str, high: str) -> bool:
    """False if what all words from ``low`` to ``high`` begin with is more than one edit from any beginning of ``word``."""
    beginning = os.path.commonprefix([low, high])
    i = len(os.path.commonprefix([word, beginning]))
    alike = lambda a, b: a.startswith(b) or b.startswith(a)
    return any(alike(word[j:], beginning[k:]) for j, k in ((i + 1, i + 1), (i, i + 1), (i + 1, i)))


def spelling_variants(docs: DataFrame, text_col: str = "text", shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """One row per word of the corpus with the usual form that it is a variant of.

    Words are those of :func:`word_counts`.  Two words are near if one inserted,
    deleted or replaced character turns one into the other.  Returns ``word``;
    ``form``, the most frequent near word (the first in code-point order at
    ties) if it occurs at least ``times`` as often, else null; ``root``, the
    last word when forms are followed (the word itself without a form); ``n``,
    ``n_near`` (near words) and ``form_n``, the form's ``n``.

    Null and empty texts add no words, repeated rows count again, and an empty
    table has no words.  Other columns are ignored, whatever their names.
    ``shortest`` must be at least 2.
    """
    words = stored(word_counts(docs, text_col, shortest, least), "word-counts")
    slices = -(-words.count() // SLICE_WORDS) or 1
    sent = _dealt(words, False, slices).unionByName(_dealt(words, True, slices))
    partial = sent.groupBy("backward", "slice").applyInArrow(lambda table: _search(table), "word string, n_near long, near_n long, near string")
    best = partial.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= times * F.col("n")
    out = stored(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(usual, -F.col("best.n")).alias("form_n")
    ), "word-forms")

    # Each round doubles the forms followed.  Every form is several times as frequent, so rounds are few.
    ways = out.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if not ways.where("moved").limit(1).count():
            break
        ways = ways.drop("moved")
    return out.join(ways.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
