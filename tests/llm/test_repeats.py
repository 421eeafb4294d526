"""Repeated strings and passages against a plain search, on documents made up for the test."""

import random

import numpy as np
import pytest

from orderlens.llm import repeats
from orderlens.llm.suffix_automaton import SuffixAutomaton, remove_repeated_passages
from orderlens.llm.suffix_blocks import equal_windows, remove_repeated_strings

SCHEMA = "doc_id long, text string, id string, row int"


def made_up_documents(seed: int, count: int = 60) -> list[tuple]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(rng.randint(8, 60))) for _ in range(6)]
    rows = []
    for i in range(count):
        parts = [rng.choice(passages)[rng.randint(0, 9) :] if rng.random() < 0.5 else " ".join(word() for _ in range(rng.randint(0, 30))) for _ in range(rng.randint(0, 5))]
        rows.append((rng.randint(0, 3 * count), rng.choice([" ", "\n ", "\t"]).join(parts), "x", i))
    rows += [rows[3], rows[4], (1, None, None, None), (None, passages[0], "a", 1), (None, passages[0], "b", 2), (2, "", "", 0)]
    return rows + [(500, "la " * 400, "", 1), (501, "la " * 300, "", 1), (502, "a" * 300, "", 1), (503, "b" + "a" * 200, "", 1)]


def covered(rows: list[tuple], split, length: int) -> list[tuple]:
    """Per row: id, symbols, and which of them a repeated window covers."""
    texts = [(float("inf") if r[0] is None else r[0], split(r[1] or "")) for r in rows]
    least: dict = {}
    for i, s in texts:
        for k in range(len(s) - length + 1):
            window = tuple(s[k : k + length])
            least[window] = min(i, least.get(window, i))
    out = []
    for i, s in texts:
        gone = np.zeros(len(s), bool)
        for k in range(len(s) - length + 1):
            if least[tuple(s[k : k + length])] < i:
                gone[k : k + length] = True
        out.append((None if i == float("inf") else i, s, gone))
    return out


@pytest.mark.parametrize("many", [2000, 1])
def test_strings_match_a_plain_search(spark, monkeypatch, many):
    monkeypatch.setattr(repeats, "MANY_SURROUNDINGS", many)
    rows = made_up_documents(1)
    found = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    expected = [
        (i, len(s), int(g.sum()), int((np.diff(np.append(0, g.astype(int))) == 1).sum()), bytes(b for b, x in zip(s, g) if not x))
        for i, s, g in covered(rows, lambda t: t.encode(), 50)
    ]
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found), key=key) == sorted(expected, key=key)
    assert any(r[2] for r in expected)


@pytest.mark.parametrize("many", [2000, 1])
def test_passages_match_a_plain_search(spark, monkeypatch, many):
    monkeypatch.setattr(repeats, "MANY_SURROUNDINGS", many)
    rows = made_up_documents(2)
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    expected = [(i, len(s), int(g.sum()), " ".join(w for w, x in zip(s, g) if not x)) for i, s, g in covered(rows, str.split, 13)]
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert any(r[2] for r in expected)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_strings(empty).collect() == []
    assert remove_repeated_passages(empty).collect() == []


@pytest.mark.parametrize("length", [24, 31, 50])
def test_cover_ranks_tell_equal_windows(length):
    rng = np.random.default_rng(length)
    text = np.concatenate([np.tile(rng.integers(0, 2, 40), 5), rng.integers(0, 2, 60), np.zeros(90)]).astype(np.uint8)
    text = np.concatenate([text, text[7:200]])
    starts = np.arange(len(text) - length + 1)
    classes = equal_windows(text, starts, length)
    same = {}
    for start, number in zip(starts, classes):
        assert same.setdefault(text[start : start + length].tobytes(), number) == number
    assert len(set(same.values())) == len(same)


def test_matching_statistics():
    automaton = SuffixAutomaton()
    automaton.add(list("abcabd"))
    automaton.add(list("bca"))
    assert automaton.match(list("xabcabxd")) == [0, 1, 2, 3, 4, 5, 0, 1]
