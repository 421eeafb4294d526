"""Spelling variants against a comparison of all pairs of words, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from orderlens.llm import spelling
from orderlens.llm.spelling import may_hold, near_words, spelling_variants

SCHEMA = "doc_id long, text string, word string, n int, form string"


def near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def variants(texts: list[str | None], shortest: int, times: int) -> list[tuple]:
    lower = str.maketrans(spelling.CAPITALS, spelling.CAPITALS.lower())
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= shortest)
    counts = {w: n for w, n in counts.items() if n > 1}
    close = {w: sorted((x for x in counts if near(w, x)), key=lambda x: (-counts[x], x)) for w in counts}
    forms = {w: x[0] if x and counts[x[0]] >= times * counts[w] else None for w, x in close.items()}

    def root(w):
        return root(forms[w]) if forms[w] else w

    return [(w, forms[w], root(w), counts[w], len(close[w]), counts.get(forms[w])) for w in counts]


@pytest.mark.parametrize(("seed", "shortest", "slice_words"), [(1, 7, 50_000), (2, 3, 40)])
def test_variants_match_all_pairs(spark, monkeypatch, seed, shortest, slice_words):
    monkeypatch.setattr(spelling, "SLICE_WORDS", slice_words)
    rng = random.Random(seed)
    words = ["".join(rng.choices("abÉé", k=rng.randint(2, 10))) for _ in range(60)]
    words += [w[:i] + rng.choice(["", "a", "bé"]) + w[i + 1 :] for w in words for i in [rng.randrange(len(w))]]
    texts = [" 1".join(rng.choices(words, [3 ** (i % 9) for i in range(len(words))], k=400)) for _ in range(8)] + [None, "", words[0] * 3000, words[0] * 3000]
    texts.append(" ".join(["zabcdefg"] * 2 + ["zabcdefgh"] * 8 + ["zabcdefghi"] * 30))
    docs = spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = spelling_variants(docs, shortest=shortest, times=3).collect()
    expected = variants(texts, shortest, 3)
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert any(x[1] != x[2] for x in expected if x[1])


def test_search_of_sorted_words():
    rng = random.Random(4)
    for _ in range(60):
        listed = sorted({"".join(rng.choices("abé", k=rng.randint(2, 8))) for _ in range(40)})
        asked = listed + ["".join(rng.choices("abé", k=rng.randint(2, 8))) for _ in range(9)]
        found = {(q, w) for q, w in zip(*(x.tolist() for x in near_words(listed, asked))) if spelling._same_first_half(asked[q], listed[w])}
        assert found == {(i, j) for i, q in enumerate(asked) for j, w in enumerate(listed) if near(q, w) and spelling._same_first_half(q, w)}
        low, high = sorted(rng.sample(listed, 2))
        assert all(may_hold(q, low, high) for q in asked for w in listed if low <= w <= high and near(q, w))


def test_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
