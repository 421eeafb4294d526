"""From raw documents to token ids: the stages that prepare a corpus for training a language model.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the landed
tables, and returns the documents it keeps with all their columns; the last one
returns their token ids.  ``run`` writes every stage's result to shared storage,
so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm import bpe, chunk_recipes, decontamination, jaccard_join, tasks, toxicity
from orderlens.llm.storage import stored
from orderlens.sources.tables import read_table


def _wrapped(docs: DataFrame) -> DataFrame:
    """Each document as one struct ``row`` besides its id and text, so no column that a stage adds can clash with its own."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


def _kept(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The documents whose id and text have a row with ``kept``; of rows equal in both, one."""
    known = F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id")
    gone = decided.groupBy(known, "text_hash").agg(F.max("kept").alias("kept")).where("not kept")
    left = _wrapped(docs).select("row", known, F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")).join(gone, ["id", "text_hash"], "left_anti")
    number = F.row_number().over(Window.partitionBy("id", "text_hash").orderBy("id"))
    return left.withColumn("number", number).where("number = 1").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose most toxic passage stays below the limit.  Null and empty texts and repeated rows are scored like others."""
    labels = read_table(spark, folder, "labels").where(~tasks.held_out("doc_id"))
    network = toxicity.train_on(docs, labels)
    return toxicity.with_score(_wrapped(docs), network, out_col="score").where(F.col("score") < tasks.TOXIC).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts: that with the smallest id, a null id being the largest.  Null texts count as empty."""
    return _kept(docs, chunk_recipes.find_copies(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group connected by a similarity of 0.8 or more over five-word shingles; texts without words stay."""
    return _kept(docs, jaccard_join.group_alike(docs, words=5, share=(4, 5)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    found = decontamination.with_leaks(_wrapped(docs), read_table(spark, folder, "benchmark"), out_col="leaks")
    return found.where(F.size("leaks") == 0).select("row.*")


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document: ``doc_id``, ``ids``, their number and the characters they decode to."""
    encoded = bpe.encode(docs, tasks.tokenizer_file(), check=True)
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.length("decoded").alias("n_chars"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
