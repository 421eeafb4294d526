"""Remove groups of lines that repeat anywhere in a corpus, whatever stands before them.

A hash rolls over the lines of each document and names every group of a few
consecutive lines.  A longer repeated block is a row of such groups that
overlap, so it is found whole wherever it begins and ends.  SHA-256 is used,
whose equal values mean equal text, so only digests and places are shuffled to
find repeats.  All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _groups(lines: Column, window: int) -> Column:
    """Each line with the ``window`` - 1 lines after it as one text; null where the document ends before."""
    groups, later = lines, lines
    for _ in range(window - 1):
        later = F.slice(later, F.lit(2), F.size(later))
        groups = F.zip_with(groups, later, lambda a, b: F.concat(a, F.lit("\n"), b))
    return groups


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 2) -> DataFrame:
    """Cut every block of ``window`` or more lines that stands earlier in the corpus too.

    Earlier means in a document with a smaller id, or further up in the same
    one without overlap.  The first occurrence of a line always stays.  Returns
    one row per input row: the id, ``n_lines``, ``n_removed`` and ``kept``, the
    remaining lines.

    A null text counts as empty (one empty line, as for any empty text).
    Rows that repeat an id and text keep the same lines, as one document; a
    null id counts as larger than all others.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("document"), text.alias("text"))
    split = F.split("text", "\n", -1)

    placed = texts.select("id", "document", F.posexplode(_groups(split, window)).alias("at", "group")).where("group is not null")
    groups = placed.select("id", "document", "at", F.unhex(F.sha2("group", 256)).alias("digest"))
    order = F.struct(F.col("id").isNull().alias("none"), "id", "document", "at")
    firsts = groups.groupBy("digest").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1").select("digest", "first")
    later = groups.join(firsts, "digest").where((F.col("first.document") != F.col("document")) | (F.col("at") - F.col("first.at") >= window))
    covered = F.flatten(F.transform(F.collect_set("at"), lambda at: F.sequence(at, at + (window - 1))))
    gone = later.groupBy("document").agg(F.sort_array(F.array_distinct(covered)).alias("gone"))

    # One mark per line up to the last that goes, so the work grows with the lines and not with their square.
    before = F.slice(F.concat(F.array(F.lit(-1)), F.col("gone")), F.lit(1), F.size("gone"))
    marks = F.flatten(F.zip_with("gone", before, lambda at, last: F.concat(F.array_repeat(F.lit(False), at - last - 1), F.array(F.lit(True)))))
    left = F.filter(F.zip_with(split, marks, lambda line, mark: F.when(mark, F.lit(None)).otherwise(line)), lambda line: line.isNotNull())
    some = F.col("gone").isNotNull()
    return texts.join(gone, "document", "left").select(
        F.col("id").alias(id_col),
        F.size(split).cast("long").alias("n_lines"),
        F.when(some, F.size("gone")).otherwise(0).cast("long").alias("n_removed"),
        F.when(some, F.array_join(left, "\n")).otherwise(F.col("text")).alias("kept"),
    )
