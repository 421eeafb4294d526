"""Counts and cutoffs of the quality rules against plain Python, on texts made up for the test."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from orderlens.llm.quality_rules import binomial_tail, counts_of, verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, counts string, measures int"


def counted(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(x in "#*$%&|<>" for x in text), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "one", "a b c d e", "a b c d e a b c d e", "x " * 3000, "é ü\x0b# |\n\n#", "same\nsame\r\nsame\n\n \nsame"]
    texts += ["".join(rng.choices(["a", "b ", "é ", "\n", "#", "C"], k=rng.randint(0, 120))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = docs.select("doc_id", counts_of(F.col("text")).alias("c")).select("doc_id", *[f"c.{n}" for n in names]).collect()
    assert sorted(map(tuple, found)) == [(i, *counted(t)) for i, t in enumerate(texts)]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1, 0.05), (0, 85, 0.05), (3, 200, 0.05), (11, 300, 0.05), (20, 300, 0.05), (400, 10_000, 0.05), (0, 100_000, 0.05)]
    found = spark.createDataFrame(cases, "k long, n long, p double").select(binomial_tail(F.col("k"), F.col("n"), 0.05)).collect()
    for (k, n, p), (chance,) in zip(cases, found):
        exact = sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1)) if n <= 300 else None
        if k >= n * p:
            assert chance == 1
        elif exact is not None:
            assert math.isclose(chance, exact, rel_tol=1e-9)
        else:
            logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
            assert math.isclose(chance, sum(map(math.exp, logs)), rel_tol=1e-6, abs_tol=1e-300)


def document(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 60))]
    return " ".join(w if good and rng.random() > 0.01 else w + "%%" for w in words)


def test_cutoffs_spare_good_documents_and_need_proof(spark):
    rng = random.Random(7)
    # Language "a" has plenty of labels; "b" has too few to prove any cutoff, and none are known for a null language.
    rows = [(i, document(rng, i % 4 > 0), "a" if i < 1600 else "b" if i < 1640 else None, "own", 1) for i in range(1660)]
    rows += [(5000, None, "a", None, None), (5001, "too few words", "b", None, None), rows[1], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(1640)], "doc_id long, quality int")
    found = verdicts(docs, labels).select("doc_id", "base_failed", "kept").collect()
    assert len(found) == len(rows)
    kept = {r.doc_id: r.kept for r in found}
    good = [kept[i] for i in range(1600) if i % 4]
    assert good.count(False) <= 0.05 * len(good)
    assert not any(kept[i] for i in range(0, 1600, 4))
    assert all(kept[i] for i in range(1600, 1660))
    assert {r.doc_id for r in found if r.base_failed} == {5000, 5001} and not kept[5000] and not kept[5001]


def test_without_labels_or_rows_only_base_rules_reject(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = spark.createDataFrame([(1, "%% " * 9, "a", "", 0), (2, " ".join(f"%{i}" for i in range(30)), "a", "", 0)], SCHEMA)
    assert sorted((r.doc_id, r.kept) for r in verdicts(docs, none).collect()) == [(1, False), (2, True)]
    assert verdicts(docs.where("false"), none).collect() == []
