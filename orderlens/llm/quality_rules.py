"""Quality rules whose cutoffs are proven on labelled documents to spare good ones.

1. Every document gets a few measures of junk, such as its share of symbols.
2. Labelled documents are split in two.  On one part, good documents suggest
   cutoffs: a ladder of policies, from one that rejects nothing they hold to ever
   stricter ones.
3. On the other part, each stratum climbs the ladder for itself.  An exact
   binomial test must show at every step that the policy rejects no more than
   the allowed share of good documents.  The climb ends at the first step that
   fails, so it needs no correction for the number of steps; the confidence is
   divided by the number of strata, so that all hold at once.

A stratum with too few labels to prove anything keeps all its documents.  All
work is done by Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: Shares of good documents that the policies of the ladder may reject where cutoffs are suggested.
LADDER = [0.0, 0.0005, 0.001, 0.002, 0.005, 0.01, 0.02, 0.03, 0.04, 0.06, 0.08]
#: Strata that may share the certainty.
MOST_STRATA = 100
MEASURES = ["symbols", "capitals", "same_lines", "same_words", "long_words"]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _after(values: Column, n: int) -> Column:
    """An array without its first ``n`` values."""
    return F.slice(values, F.lit(n + 1), F.greatest(F.size(values) - n, F.lit(0)))


def _repeated(values: Column) -> Column:
    """Of structs (value, at), those whose value occurs more than once."""

    def neighbours(ordered: Column) -> Column:
        same = F.zip_with(ordered, _after(ordered, 1), lambda a, b: F.coalesce(a["value"] == b["value"], F.lit(False)))
        either = _with(same, lambda x: F.zip_with(x, F.concat(F.array(F.lit(False)), x), lambda after, before: F.coalesce(after, F.lit(False)) | before))
        return F.filter(F.zip_with(ordered, either, lambda x, again: F.when(again, x)), lambda x: x.isNotNull())

    return _with(F.sort_array(values), neighbours)


def _sequence_hashes(words: Column, window: int) -> Column:
    """A hash of every ``window`` consecutive words."""

    def longer(single: Column, joined: Column, n: int) -> Column:
        if n == window:
            return F.slice(joined, F.lit(1), F.greatest(F.size(joined) - (window - 1), F.lit(0)))
        step = n if 2 * n <= window else 1
        return _with(F.zip_with(joined, _after(joined if step > 1 else single, n), lambda a, b: F.xxhash64(a, b)), lambda x: longer(single, x, n + step))

    return _with(F.transform(words, lambda x: F.xxhash64(x)), lambda x: longer(x, x, 1))


def _repeated_words(words: Column, window: int) -> Column:
    """How many words stand in a sequence of ``window`` words that occurs more than once."""

    def compared(hashes: Column) -> Column:
        # Equal hashes only say which sequences to compare.
        maybe = _repeated(F.transform(hashes, lambda h, i: F.struct(h.alias("value"), i.alias("at"))))
        texts = F.transform(maybe, lambda x: F.struct(F.array_join(F.slice(words, x["at"] + 1, window), " ").alias("value"), x["at"].alias("at")))
        return F.sort_array(F.transform(_repeated(texts), lambda x: x["at"]))

    def covered(places: Column) -> Column:
        steps = F.zip_with(places, _after(places, 1), lambda a, b: F.least(F.lit(window), F.coalesce(b - a, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    # Most texts repeat nothing, which the number of distinct hashes shows at once.
    return _with(_sequence_hashes(words, window), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _with(compared(h), covered)).otherwise(F.lit(0)))


def counts_of(text: Column, window: int = 5) -> Column:
    """Counts of one whole text, as a struct; null counts as empty.

    ``n_words``; ``word_chars``, their characters; ``n_symbols``; ``n_dup_lines``, lines with a
    word that are equal to an earlier line; ``n_repeat_words``, words in sequences of ``window`` words
    that the text holds more than once; ``n_capitals`` (A-Z); ``n_lines``, lines with a word.
    """

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).alias("n"), F.length(F.array_join(words, "")).alias("chars"), _repeated_words(words, window).alias("repeated"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("repeated"))

    def counted(text: Column) -> Column:
        words = _with(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), of_words)
        lines = _with(F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD)), of_lines)

        def named(x: Column) -> Column:
            values = {
                "n_words": x["words"]["n"],
                "word_chars": x["words"]["chars"],
                "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
                "n_dup_lines": x["lines"]["repeated"],
                "n_repeat_words": x["words"]["repeated"],
                "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
                "n_lines": x["lines"]["n"],
            }
            return F.struct(*[v.cast("long").alias(k) for k, v in values.items()])

        return _with(F.struct(words.alias("words"), lines.alias("lines")), named)

    return _with(F.coalesce(text.cast("string"), F.lit("")), counted)


def base_failed(counts: Column) -> Column:
    """True for texts that no cutoff decides on: fewer than 10 words, or over a fifth of them in repeated sequences."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def measures(counts: Column) -> Column:
    """Measures of junk, each higher for worse texts."""
    shares = [("n_symbols", "word_chars"), ("n_capitals", "word_chars"), ("n_dup_lines", "n_lines"), ("n_repeat_words", "n_words"), ("word_chars", "n_words")]
    value = lambda a, b: F.coalesce(F.try_divide(counts[a].cast("double"), counts[b].cast("double")), F.lit(0.0))
    return F.struct(*[value(a, b).alias(k) for k, (a, b) in zip(MEASURES, shares)])


def log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x >= 1, by Stirling's series at x + 8 (error below 1e-11)."""
    y = x + 8.0
    series = 1 / (12 * y) - 1 / (360 * F.pow(y, F.lit(3))) + 1 / (1260 * F.pow(y, F.lit(5)))
    product = x
    for i in range(1, 8):
        product = product * (x + float(i))
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + series - F.log(product)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Exact chance of at most ``k`` successes in ``n`` trials of chance ``p``; 1 where ``k`` is not below the mean.

    The terms fall from k downwards, so the sum ends where they no longer count.
    """
    k, n = k.cast("double"), n.cast("double")
    last = log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    steps = F.sequence(F.lit(0), F.least(k, F.ceil(40 + 12 * F.sqrt(n))).cast("int"))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term"))
    grown = F.aggregate(
        steps, start,
        lambda s, i: F.struct((s["sum"] + s["term"]).alias("sum"), (s["term"] * (k - i) / (n - k + i + 1) * ((1 - p) / p)).alias("term")),
        lambda s: s["sum"],
    )
    return F.when(k >= n * p, 1.0).otherwise(F.least(F.exp(last) * grown, F.lit(1.0)))


def _rung(ladder: list[dict[str, float]]) -> Column:
    """The first policy of the ladder, from 1, that rejects a text; null if none does."""
    above = [" OR ".join(f"measures.{m} > {cutoffs[m]!r}D" for m in MEASURES) for cutoffs in ladder]
    return F.expr("CASE " + " ".join(f"WHEN {x} THEN {i}" for i, x in enumerate(above, 1)) + " END") if ladder else F.lit(None).cast("int")


def suggested_cutoffs(good: DataFrame) -> list[dict[str, float]]:
    """The ladder: for every step, the cutoff of each measure that leaves all but a small share of the good documents."""
    quantiles = [1.0 - x for x in LADDER]
    found = good.agg(*[F.percentile_approx(F.col("measures")[m], quantiles, 10_000).alias(m) for m in MEASURES]).first()
    return [dict(zip(MEASURES, x)) for x in zip(*found)] if found[0] else []


def proven_steps(good: DataFrame, ladder: list[dict[str, float]], risk: float, doubt: float) -> dict[str | None, int]:
    """How far each stratum may climb the ladder, judged by good documents that did not suggest it."""
    if not ladder:
        return {}
    steps = range(1, len(ladder) + 1)
    reached = good.select("stratum", _rung(ladder).alias("rung")).groupBy("stratum", "rung").agg(F.count(F.lit(1)).alias("n"))
    counted = reached.groupBy("stratum").agg(F.sum("n").alias("n"), F.array(*[F.coalesce(F.sum(F.when(F.col("rung") <= i, F.col("n"))), F.lit(0)) for i in steps]).alias("rejected"))
    tested = counted.select("stratum", F.transform("rejected", lambda k: binomial_tail(k, F.col("n"), risk)).alias("chances")).limit(MOST_STRATA + 1).collect()
    if len(tested) > MOST_STRATA:
        raise ValueError(f"more than {MOST_STRATA} strata: choose a column with fewer values")
    allowed = doubt / max(1, len(tested))
    return {r.stratum: next((i for i, chance in enumerate(r.chances) if chance > allowed), len(ladder)) for r in tested}


def verdicts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang", good_col: str = "quality", risk: float = 0.05, doubt: float = 0.05) -> DataFrame:
    """Judge every document by base rules and proven cutoffs.

    ``labels`` marks good documents with 1 in ``good_col``.  With a certainty of
    1 - ``doubt``, the cutoffs reject at most a share ``risk`` of the good documents
    of every stratum at once, among those that do not fail the base rules.

    Returns one row per input row: the id, ``counts`` (see :func:`counts_of`),
    ``base_failed``, ``kept`` and ``text_hash``, Spark's xxhash64 of the text.  A null
    text counts as empty and fails the base rules; a null stratum is a stratum of
    its own.  Rows with the same id count as one labelled document.  Without
    labels nothing is proven, so only the base rules reject.  Other columns are
    ignored, whatever their names.  More than ``MOST_STRATA`` strata are an error,
    since the certainty is shared among them.
    """
    text = F.col(text_col).cast("string")
    own = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).cast("string").alias("stratum"), counts_of(text).alias("counts"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash"))
    counted = stored(own, "text-counts")
    measured = counted.select("id", "stratum", "text_hash", "counts", base_failed(F.col("counts")).alias("base_failed"), measures(F.col("counts")).alias("measures"))
    good = labels.where(F.col(good_col) == 1).select(F.col(id_col).alias("id"))
    marked = measured.where("not base_failed").join(good, "id", "left_semi").groupBy("id").agg(F.min(F.struct("stratum", "measures")).alias("x")).select("id", "x.stratum", "x.measures")
    tuning = F.pmod(F.xxhash64("id"), F.lit(3)) == 0
    ladder = suggested_cutoffs(marked.where(tuning))
    steps = proven_steps(marked.where(~tuning), ladder, risk, doubt)

    allowed = F.lit(0)
    for stratum, step in steps.items():
        allowed = F.when(F.col("stratum").eqNullSafe(F.lit(stratum)), F.lit(step)).otherwise(allowed)
    rejected = F.coalesce(_rung(ladder) <= allowed, F.lit(False))
    return measured.select(F.col("id").alias(id_col), "counts", "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"), "text_hash")
