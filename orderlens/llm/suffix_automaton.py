"""Remove word sequences that repeat across documents, by matching texts against suffix automata.

Passages that may repeat are gathered in shards (:mod:`orderlens.llm.repeats`).
For each shard one suffix automaton holds the passages of the documents read so
far, in the order of their ids.  A passage runs through the automaton word by
word, which gives its matching statistics: the longest sequence ending at each
word that a smaller document has too.  Where that reaches the window length,
the window is a repeat.  Then the passage is added.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.repeats import Unit, covered_symbols, remove_repeats


class SuffixAutomaton:
    """All word sequences of the passages added so far."""

    def __init__(self) -> None:
        self.links, self.lengths, self.steps = [-1], [0], [{}]

    def _state(self, length: int, link: int, steps: dict) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self.steps.append(steps)
        return len(self.lengths) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for exactly the sequences that end in ``state`` plus ``word``."""
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        copy = self._state(length, self.links[target], dict(self.steps[target]))
        self.links[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.links[state]
        return copy

    def add(self, passage: list[bytes]) -> None:
        last = 0
        for word in passage:
            if word in self.steps[last]:
                last = self._split(last, word, self.steps[last][word])
                continue
            new, state = self._state(self.lengths[last] + 1, 0, {}), last
            while state >= 0 and word not in self.steps[state]:
                self.steps[state][word] = new
                state = self.links[state]
            if state >= 0:
                self.links[new] = self._split(state, word, self.steps[state][word])
            last = new

    def match(self, passage: list[bytes]) -> list[int]:
        """For each word, the length of the longest known sequence that ends there."""
        state = length = 0
        out = []
        for word in passage:
            while word not in self.steps[state] and state:
                state = self.links[state]
                length = self.lengths[state]
            if word in self.steps[state]:
                state = self.steps[state][word]
                length += 1
            out.append(length)
        return out


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 13) -> DataFrame:
    """Cut every word covered by ``length`` words that also begin in a document with a smaller id.

    Words are separated by ASCII white space and compared as they are; windows
    are judged on the documents as given.  Returns one row per input row: the
    id, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by
    one space.

    A null text has no words; documents of fewer than ``length`` words lose
    none.  Rows with the same id never cut each other, and a null id counts
    as larger than all others.  Other columns are ignored, whatever their names.
    """
    unit = Unit(words=True, length=length, anchor=length // 2 + 1)

    def find(pieces: list[np.ndarray], windows: np.ndarray, ids: np.ndarray) -> np.ndarray:
        found = np.zeros(windows.sum(), bool)
        places = np.cumsum(windows) - windows
        automaton, waiting = SuffixAutomaton(), []
        order = np.argsort(ids, kind="stable")
        for i, new in zip(order.tolist(), np.append(True, np.diff(ids[order]) != 0).tolist()):
            if new:  # a document doesn't match itself
                for passage in waiting:
                    automaton.add(passage)
                waiting = []
            passage = pieces[i].tobytes().split()
            found[places[i] : places[i] + windows[i]] = np.array(automaton.match(passage)[length - 1 :]) >= length
            waiting.append(passage)
        return found

    def remove(texts: list[bytes], runs: list) -> list[pa.Array]:
        count, removed, kept = [], [], []
        for text, run in zip(texts, runs):
            words = text.split()
            count.append(len(words))
            if run is not None:
                words = list(compress(words, (~covered_symbols(*run, 0, len(words), length)).tolist()))
            removed.append(count[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return [pa.array(count, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]

    return remove_repeats(docs, id_col, text_col, unit, find, remove, "n_words long, n_removed long, kept string")
