"""Licence notices in files, found with a positional index of rare licence words.

Each template is a phrase or notice with the positions of its words.  In how
many files each of them stands is counted over the whole corpus, which tells
every template's rarest word.  Only files that hold such a word are looked up:
their licence words meet the templates' postings, and entries that agree on where
the template would begin belong to one notice.  A notice counts when its rarest
word is there and its key phrase stands complete.  All work on files is done by
Spark's own functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases whose every place is reported, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices: label, text (``*`` for a word that doesn't matter), and how many of its first words are the key phrase.
NOTICES = (
    ("mit", "permission * hereby granted free * charge * any person obtaining", 4),
    ("apache", "apache license version 2 0", 3),
    ("gpl", "gnu general public license version", 4),
    ("lgpl", "gnu lesser general public license", 5),
    ("agpl", "gnu affero general public license", 5),
    ("bsd", "redistribution * use * source * binary forms * * without modification", 5),
    ("mpl", "mozilla public license version 2 0", 3),
    ("cc", "licensed under cc by", 4),
    ("cc", "creative commons attribution", 3),
)


def _postings() -> list[tuple[int, str, int, bool]]:
    """Template number, word, position and whether the word is part of the key phrase."""
    texts = [(text, len(text.split())) for text in PHRASES] + [(text, key) for _, text, key in NOTICES]
    return [(n, word, i, i < key) for n, (text, key) in enumerate(texts) for i, word in enumerate(text.split()) if word != "*"]


def _weighted(postings: list[tuple[int, str, int, bool]], files: dict[str, int], total: int) -> list[tuple]:
    """The postings with each word's weight, and their template's whole weight, largest weight and number of key words."""
    weights = {word: math.log((total + 1) / (files.get(word, 0) + 0.5)) for _, word, _, _ in postings}
    out = []
    for template, word, position, key in postings:
        own = [(weights[w], k) for n, w, _, k in postings if n == template]
        out.append((template, word, position, key, weights[word], sum(w for w, _ in own), max(w for w, _ in own), sum(k for _, k in own)))
    return out


def _table(docs: DataFrame, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small fixed table made of literals."""
    structs = [F.struct(*(F.lit(v).alias(n) for n, v in zip(names, row))) for row in rows]
    return docs.sparkSession.range(1).select(F.inline(F.array(*structs)))


def _labels(column: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(column)), ",")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence phrases and notices in every text.

    Returns one row per input row: the id, ``n_words``, ``n_base`` (places of
    the phrases in ``PHRASES``), ``first_word`` and ``last_word`` (their
    smallest and largest start, from 0; else null), ``base_labels`` and
    ``labels`` (with those of notices; distinct, sorted, comma-joined) and
    ``score``: the share of the best match's weight that is present, its words
    weighted by inverse document frequency (0 without any match).

    Only A-Z are lower-cased.  A null text counts as empty and has no labels.
    Repeated and null ids are kept apart by row.  Other columns are ignored.
    """
    postings = _postings()
    vocabulary = F.array(*(F.lit(w) for w in sorted({p[1] for p in postings})))
    lower = F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")), UPPER, LOWER)
    words = docs.select(F.col(id_col).alias("id"), F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)).alias("words"))

    # Files by word, and all files under the empty word: no more rows than the templates have words.
    known = F.concat(F.array_intersect("words", vocabulary), F.array(F.lit("")))
    frequency = {r.word: r["count"] for r in words.select(F.explode(known).alias("word")).groupBy("word").count().collect()}
    weighted = _weighted(postings, frequency, frequency.get("", 0))
    rarest = F.array(*(F.lit(w) for w in sorted({word for _, word, _, _, weight, _, largest, _ in weighted if weight == largest})))

    found = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda x: F.array_contains(vocabulary, x["word"]))
    none = F.array().cast("array<struct<word:string,at:int>>")
    # No template is whole without its rarest word, so other files need no positions.
    files = words.select("id", F.size("words").cast("long").alias("n_words"), F.when(F.arrays_overlap("words", rarest), found).otherwise(none).alias("found"), F.monotonically_increasing_id().alias("file"))
    files = stored(files, "licence-words")

    hits = files.select("file", F.inline("found"))
    index = _table(docs, weighted, ["template", "word", "position", "key", "weight", "full_weight", "rarest", "key_words"])
    places = (
        hits.join(F.broadcast(index), "word")  # a few dozen rows, whatever the corpus
        .groupBy("file", "template", (F.col("at") - F.col("position")).alias("start"))
        .agg(
            F.sum("weight").alias("weight"),
            F.max("weight").alias("rarest_found"),
            F.sum(F.col("key").cast("int")).alias("key_found"),
            *(F.first(c).alias(c) for c in ("full_weight", "rarest", "key_words")),
        )
        .where("key_found = key_words")
    )
    base = F.col("template") < len(PHRASES)
    names = [*PHRASES.values(), *(label for label, _, _ in NOTICES)]
    label = reduce(lambda rest, n: F.when(F.col("template") == n, names[n]).otherwise(rest), range(len(names)), F.lit(None))
    notices = (
        places.where(base | (F.col("rarest_found") >= F.col("rarest")))
        .groupBy("file")
        .agg(
            F.count(F.when(base, 1)).alias("n_base"),
            F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
            _labels(F.collect_set(F.when(base, label))).alias("base_labels"),
            _labels(F.collect_set(label)).alias("labels"),
            F.max(F.least(F.col("weight") / F.col("full_weight"), F.lit(1.0))).alias("score"),
        )
    )
    out = files.select("file", "id", "n_words").join(notices, "file", "left")
    return out.select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
