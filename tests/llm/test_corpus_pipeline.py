"""Every stage of the corpus pipeline on documents made up for the test: columns, nulls, repeated rows and no rows."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, _id string, _score double, _text string, _number int, _leaks string, row string, `a.b` int"


@pytest.fixture(scope="module")
def landed(spark, scratch):
    """Landed tables with harmless and abusive texts, and one benchmark item."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(3, 8)))
    texts = {i: " ".join(word() for _ in range(40)) + (" you stupid filthy idiot" * 8 if i % 5 == 0 else "") for i in range(300)}
    item = " ".join(word() for _ in range(30))
    folder = f"{scratch}/corpus"
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in texts], "doc_id long, toxic int").write.parquet(f"{folder}/labels")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark")
    own = lambda i, text: (i, text, f"a{i}", 0.5, "t", 7, "l", "r", 1)
    clean = [i for i in texts if i % 5]
    rows = [own(i, t) for i, t in texts.items()]
    near = texts[clean[1]] + " more"
    rows += [own(900, texts[clean[0]]), own(901, near), own(902, f"before {item} after"), own(903, None), own(904, ""), own(clean[2], texts[clean[2]]), own(None, "alone here")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), folder


def ids(df) -> list:
    return sorted((r.doc_id for r in df.collect()), key=str)


def test_stages_keep_columns_and_drop_what_they_name(spark, landed):
    docs, folder = landed
    before = ids(docs)
    stages = dict(corpus_pipeline.STAGES)
    copies, near, leaks = (stages[name](spark, docs, folder) for name in ("exact copies", "near copies", "benchmark leaks"))
    for out in (copies, near, leaks):
        assert out.schema.names == docs.schema.names
        assert all((r.doc_id is None or r._id == f"a{r.doc_id}") and r._score == 0.5 and r._number == 7 and r._text == "t" and r._leaks == "l" for r in out.collect())
    gone = lambda out: sorted(set(before) - set(ids(out)), key=str)
    assert gone(copies) == [900, 904] and len(ids(copies)) == len(set(before)) - 2
    assert gone(near) == [900, 901]
    assert gone(leaks) == [902]


def test_toxic_documents_go(spark, landed):
    docs, folder = landed
    out = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert out.schema.names == docs.schema.names
    left = [i for i in ids(out) if i is not None and i < 300]
    assert sum(i % 5 == 0 for i in left) < 10 and sum(i % 5 > 0 for i in left) > 220


def test_no_documents(spark, landed):
    docs, folder = landed
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).collect() == [], name
