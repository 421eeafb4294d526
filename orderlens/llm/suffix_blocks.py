"""Remove byte strings that repeat across documents, by sorting suffixes one bucket at a time.

The suffixes that may repeat are gathered in buckets (:mod:`orderlens.llm.repeats`).
Within a bucket, suffixes are first sorted by their leading and closing eight
bytes.  Long ties are settled by the ranks of a *difference cover*: of every
seven positions three are ranked in advance, chosen so that any two suffixes
reach a ranked position after the same number of steps (at most six).  So
memory stays bounded by one bucket and no suffix is compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm import arrays
from orderlens.llm.repeats import Unit, covered_symbols, remove_repeats

PERIOD = 7
COVER = (0, 1, 3)
#: Steps after which positions with remainders i and j both stand on the cover.
STEPS = np.array([[next(s for s in range(PERIOD) if (i + s) % PERIOD in COVER and (j + s) % PERIOD in COVER) for j in range(PERIOD)] for i in range(PERIOD)])
SLOT = np.array([COVER.index(i) if i in COVER else -1 for i in range(PERIOD)])
SHORTEST = 16


def _leading_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    value = text.astype(np.uint64)
    for width in (1, 2, 4):
        value = (value[:-width] << np.uint64(8 * width)) | value[width:]
    return value


def _cover_ranks(leading: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the ``length`` bytes (a multiple of the period) from each cover position on, by doubling."""
    whole = len(leading) // PERIOD * PERIOD
    ranks = np.unique((leading[:whole].reshape(-1, PERIOD)[:, COVER] >> np.uint64(8)).ravel(), return_inverse=True)[1]
    width = 1  # in periods
    while width * PERIOD < length:
        step = min(width, length // PERIOD - width)
        later = np.append(ranks[step * len(COVER) :], np.zeros(step * len(COVER), ranks.dtype))
        ranks = np.unique((ranks.astype(np.uint64) << np.uint64(32)) | later.astype(np.uint64), return_inverse=True)[1]
        width += step
    return ranks


def equal_windows(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A class number for each start; two are equal exactly when the ``length`` bytes from there on are."""
    text = np.concatenate([text, np.zeros(length + 2 * PERIOD + 8, np.uint8)])
    leading = _leading_bytes(text)
    ranked = (length - PERIOD + 1) // PERIOD * PERIOD
    ranks = _cover_ranks(leading, ranked)
    ends = (leading[starts], leading[starts + length - 16], leading[starts + length - 8])
    order = np.lexsort(ends)
    new = np.concatenate([[True], np.any([e[order][1:] != e[order][:-1] for e in ends], axis=0)])
    group = np.empty(len(starts), np.int64)
    group[order] = np.cumsum(new) - 1
    classes = np.full(len(starts), -1)
    left = order
    while len(left):  # each tie's first suffix finds its equals; as a rule that is all of them
        heads = arrays.run_starts(group[left])
        first = np.repeat(left[heads], np.diff(np.append(heads, len(left))))
        a, b = starts[first], starts[left]
        step = STEPS[a % PERIOD, b % PERIOD]
        same = ranks[(a + step) // PERIOD * 3 + SLOT[(a + step) % PERIOD]] == ranks[(b + step) // PERIOD * 3 + SLOT[(b + step) % PERIOD]]
        classes[left[same]] = first[same]
        left = left[~same]
    return classes


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also begins in a document with a smaller id.

    Strings are judged on the documents as given and never cross documents.
    Returns one row per input row: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept``, the remaining bytes (binary,
    since a cut can fall inside a character).

    A null text counts as empty; texts shorter than ``length`` stay whole.
    Rows with the same id never cut each other, and a null id counts as
    larger than all others.  Other columns are ignored, whatever their names.
    """
    if length < 3 * SHORTEST // 2:
        raise ValueError("length must be 24 or more")
    unit = Unit(words=False, length=length, anchor=length // 3)

    def find(pieces: list[np.ndarray], windows: np.ndarray, ids: np.ndarray) -> np.ndarray:
        sizes = np.array([len(x) for x in pieces])
        begin = np.repeat(np.cumsum(sizes) - sizes, windows)
        starts = begin + np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        owner = np.repeat(ids, windows)
        return owner > arrays.smallest_of_equals(equal_windows(np.concatenate(pieces), starts, length), owner)

    def remove(texts: list[bytes], runs: list) -> list[pa.Array]:
        removed, spans, kept = [], [], []
        for text, run in zip(texts, runs):
            if run is None:
                removed.append(0), spans.append(0), kept.append(text)
                continue
            gone = covered_symbols(*run, 0, len(text), length)
            removed.append(int(gone.sum()))
            spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
        return [pa.array([len(x) for x in texts], pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]

    return remove_repeats(docs, id_col, text_col, unit, find, remove, "n_bytes long, n_removed long, n_spans long, kept binary")
