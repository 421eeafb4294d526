"""Groups of alike documents against a comparison of all pairs, on documents made up for the test."""

import random

import numpy as np
import pytest

from orderlens.llm import jaccard_join
from orderlens.llm.jaccard_join import group_alike, links_between

SCHEMA = "doc_id long, text string, component long, shingles string"


def shingles(text: str | None, n: int) -> set:
    w = (text or "").lower().split()
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def components(rows: list[tuple], n: int, share: tuple[int, int]) -> list[tuple]:
    sets, group, links = [shingles(r[1], n) for r in rows], list(range(len(rows))), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and share[1] * len(sets[i] & sets[j]) >= share[0] * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
                links[i], links[j] = links[i] + 1, links[j] + 1
    return [(r[0], len(s), min(x[0] for x, h in zip(rows, group) if h == g), k) for r, s, g, k in zip(rows, sets, group, links)]


def documents(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    passage, rows = " ".join(rng.choices("abcdefghij", k=30)), []
    for _ in range(12):
        text = rng.choices([f"w{i}" for i in range(400)], k=rng.choice([1, 3, 5, 30, 120]))
        for _ in range(rng.randint(1, 8)):
            own = list(text)
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = f"W{rng.randrange(900)}"
            rows.append((len(rows), " ".join(own) + (" " + passage) * (rng.random() < 0.2), 1, "x"))
    rng.shuffle(rows)
    return rows + [(900, None, 1, None), (901, "", 1, ""), (902, " \n", 1, ""), (903, rows[0][1], None, ""), (904, rows[0][1].upper(), 2, "")]


@pytest.mark.parametrize(("seed", "words", "share", "block"), [(1, 4, (85, 100), 3_000_000), (2, 5, (4, 5), 200), (3, 4, (1, 2), 3_000_000)])
def test_groups_match_all_pairs(spark, monkeypatch, seed, words, share, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    rows = documents(seed)
    found = group_alike(spark.createDataFrame(rows, SCHEMA).repartition(3), words=words, share=share).collect()
    assert sorted(tuple(r)[:4] for r in found) == sorted(components(rows, words, share))
    assert sum(r.kept for r in found) == len({r.component_id for r in found})


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(5, "one two three four five", 1, ""), (5, "one two three four five", 1, ""), (5, "other words", 1, ""), (None, "one two three four five", 1, ""), (None, "alone", 1, "")]
    found = group_alike(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(r)[:3] for r in found), key=str) == sorted([(5, 2, 5), (5, 2, 5), (5, 1, 5), (None, 2, 5), (None, 1, None)], key=str)
    assert group_alike(spark.createDataFrame([], SCHEMA)).collect() == []


def test_links_are_counted_and_connect_what_is_alike():
    rng = np.random.default_rng(3)
    base = np.arange(200, dtype=np.uint64)
    sets = [np.unique(np.where(rng.random(200) < rate, rng.integers(1000, 9000, 200), base).astype(np.uint64)) for rate in rng.random(60) * 0.2]
    alike = np.array([[len(np.intersect1d(a, b)) * 100 >= 85 * len(np.union1d(a, b)) for b in sets] for a in sets])
    np.fill_diagonal(alike, False)
    weights = rng.integers(1, 5, len(sets))
    for right in (np.zeros(60, bool), np.arange(60) % 3 == 0):
        compared = alike & (right[:, None] != right[None, :]) if right.any() else alike
        partners, group = links_between(sets, weights, right, (85, 100))
        assert (partners == compared @ weights).all()
        assert all(group[a] == group[b] for a, b in zip(*np.nonzero(compared)))
