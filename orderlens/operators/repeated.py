"""Telling rows with values of their own from rows that may share them, without a shuffle of whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir

#: Shared hashes up to which they are sent to every executor (some 60 bytes each there).
FEW = 4_000_000


def shared_hashes(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Hashes of the values in ``columns`` that several rows have (nulls equal), computed once.

    Steps that split the same rows, or a part of them, by the same columns can take them instead of counting again.
    """
    checkpoint_dir(rows.sparkSession)
    counts = rows.select(F.xxhash64(*columns).alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where("_n > 1").select("_hash").checkpoint()


def mark_repeated(rows: DataFrame, columns: list[str], shared: DataFrame, few: int = FEW) -> DataFrame:
    """The rows with ``_repeated``: false for those that alone have their values in ``columns``, true for the others.

    ``shared`` are the :func:`shared_hashes` of the rows.  Unlike the two parts
    of :func:`split_repeated`, both kinds of rows come from one scan.
    """
    if shared.count() > few:
        return rows.withColumn("_repeated", F.lit(True))
    known = F.broadcast(shared.withColumn("_repeated", F.lit(True)))
    marked = rows.withColumn("_hash", F.xxhash64(*columns)).join(known, "_hash", "left").drop("_hash")
    return marked.withColumn("_repeated", F.coalesce("_repeated", F.lit(False)))


def split_repeated(rows: DataFrame, columns: list[str], few: int = FEW, shared: DataFrame | None = None) -> tuple[DataFrame | None, DataFrame]:
    """Rows that alone have their values in ``columns``, and all rows that may share theirs (nulls equal).

    Only a hash of the values is shuffled.  Rows whose hash occurs once are
    surely alone; the others are for the caller to compare, so a chance
    collision changes no result.  Where more than ``few`` hashes are shared,
    nothing would be saved: the first part is None and the second has all rows.
    ``shared`` are the :func:`shared_hashes`, where they are known already.
    """
    if shared is None:
        shared = shared_hashes(rows, columns)
    if shared.count() > few:
        return None, rows
    hashed = rows.withColumn("_hash", F.xxhash64(*columns))
    known = F.broadcast(shared)
    return hashed.join(known, "_hash", "left_anti").drop("_hash"), hashed.join(known, "_hash", "left_semi").drop("_hash")


def shared_keys(rows: DataFrame, others: DataFrame, key: str, few: int = FEW) -> DataFrame:
    """Values of ``key`` that both tables hold, each once, sent to every executor if there are at most ``few``.

    Joining ``rows`` with them instead of ``others`` shuffles keys only, not whole rows.
    """
    return sent_if_few(rows.select(key).join(others.select(key), key, "left_semi").distinct(), few)


def sent_if_few(rows: DataFrame, few: int = FEW) -> DataFrame:
    """The same rows computed once, sent to every executor that joins with them if there are at most ``few``.

    Spark guesses the size of a derived table from that of the lines behind it.
    Of many lines it expects a large table, even if only a few labels are left,
    and shuffles all lines to join them with it.
    """
    checkpoint_dir(rows.sparkSession)
    found = rows.checkpoint()
    return F.broadcast(found) if found.count() <= few else found
