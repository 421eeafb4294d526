"""The text operators applied to a folder of landed tables: each task takes ``(spark, folder)``.

Texts are reported as digests here, so results stay small; the operators
themselves return the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe, chunk_recipes, decontamination, jaccard_join, license_index, line_chunks, quality_rules, suffix_automaton, suffix_blocks, toxicity, warc_archive
from orderlens.llm.storage import shared_folder, stored
from orderlens.sources.tables import read_table

#: Score from which a text counts as toxic.
TOXIC = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left of each document without 50-byte strings that a smaller document holds too."""
    out = suffix_blocks.remove_repeated_strings(read_table(spark, folder, "documents"), length=50)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def held_out(doc_id) -> F.Column:
    """A quarter of the documents, set aside to judge what is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    network = toxicity.train_on(docs, read_table(spark, folder, "labels").where(~held_out("doc_id")))
    scored = toxicity.with_score(docs, network).select("doc_id", held_out("doc_id").alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal up to white space, and the one of each that stays."""
    return chunk_recipes.find_copies(read_table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of each document without 13-word passages that a smaller document holds too."""
    out = suffix_automaton.remove_repeated_passages(read_table(spark, folder, "documents"), length=13)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def web_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the web pages, written to compressed archives and read back."""
    target = shared_folder(spark, "archives")
    archives = stored(warc_archive.write_archives(read_table(spark, folder, "pages"), target), "archive-list")
    return warc_archive.read_archives(spark, target, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Lines left of each document without blocks of lines that stand earlier in the corpus."""
    out = line_chunks.remove_repeated_lines(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in each document."""
    return license_index.scan_licenses(read_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as token ids and decoded again."""
    out = bpe.encode(read_table(spark, folder, "documents"), tokenizer_file(), check=True)
    return out.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def alike_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents connected by near-equal sets of four-word shingles."""
    return jaccard_join.group_alike(read_table(spark, folder, "documents"), words=4, share=(85, 100))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold: one row for each document and item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.with_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether it passes the quality rules."""
    judged = quality_rules.verdicts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[F.col("counts")[c].alias(c) for c in counts], "base_failed", "kept")
