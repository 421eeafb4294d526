"""Exact copies of documents, found by comparing recipes of content-defined chunks.

A document is cut where a rolling hash of its text says so, which makes equal
stretches of text give equal chunks.  Its *recipe* is the ordered list of chunk
digests.  Only recipes are shuffled for all documents; a unique recipe proves
that a document has no copy.  For the others the distinct chunks are compared
byte by byte and get verified identifiers, and equal lists of identifiers are
equal documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm import arrays
from orderlens.llm.storage import stored, text_session

ROLLING_BYTES = 16
#: One place in so many ends a chunk.
MEAN_CHUNK_BYTES = 1024


def normalised(text: bytes) -> bytes:
    """Each run of ASCII white space as one space."""
    words = b" ".join(text.split())
    if not words:
        return b" " if text else b""
    return b" " * text[:1].isspace() + words + b" " * text[-1:].isspace()


def chunks(texts: list[bytes]) -> list[list[bytes]]:
    """Each text cut behind every place where the hash of the last bytes is a multiple of the mean chunk size."""
    offsets = np.cumsum([0, *map(len, texts)])
    out = []
    for low, high in arrays.blocks(offsets):
        data = np.frombuffer(b"".join(texts[low:high]), np.uint8)
        rolling = arrays.mix(arrays.window_hashes(arrays.BYTE_VALUES[data], ROLLING_BYTES))
        cuts = np.flatnonzero(rolling % np.uint64(MEAN_CHUNK_BYTES) == 0) + ROLLING_BYTES
        begin = offsets[low : high + 1] - offsets[low]
        for text, a, b in zip(texts[low:high], begin[:-1], begin[1:]):
            own = cuts[np.searchsorted(cuts, a + ROLLING_BYTES) : np.searchsorted(cuts, b)] - a
            places = [0, *own.tolist(), len(text)]
            out.append([text[i:j] for i, j in zip(places, places[1:])])
    return out


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("row"), text.alias("text"))


def _same_row(a: str, b: str) -> Column:
    return F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & (F.col(f"{a}.row") == F.col(f"{b}.row"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest_bytes: int = 16) -> DataFrame:
    """Group documents whose texts are equal when each run of ASCII white space counts as one space.

    Returns one row per input row: the id, ``keep_id`` (the smallest id of
    its group), ``group_size``, ``kept``, ``text_sha256`` of the normalised text
    and ``text_hash``, Spark's xxhash64 of the text as given.  Exactly one row of each group is kept.

    A null text counts as empty, and all empty texts are equal.  A null id
    counts as larger than all others.  If the smallest id itself is repeated,
    one of its rows is kept.  Other columns are ignored, whatever their names.
    """

    def recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.regrouped(batches):
            texts = [normalised(x) for x in batch["text"].cast(pa.binary()).to_pylist()]
            recipe = [b"".join(hashlib.blake2b(x, digest_size=digest_bytes).digest() for x in parts) for parts in chunks(texts)]
            digests = [hashlib.sha256(x).hexdigest() for x in texts]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["row"], pa.array(recipe, pa.binary()), pa.array(digests)], ["id", "row", "recipe", "text_sha256"])

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.regrouped(batches):
            parts = chunks([normalised(x) for x in batch["text"].cast(pa.binary()).to_pylist()])
            owner = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
            place = [i for x in parts for i in range(len(x))]
            flat = [x for own in parts for x in own]
            digest = [hashlib.blake2b(x, digest_size=digest_bytes).digest() for x in flat]
            columns = [batch["id"].take(owner), batch["row"].take(owner), pa.array(place, pa.int32()), pa.array(digest, pa.binary()), pa.array(flat, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "row", "place", "digest", "content"])

    text_session(docs)
    texts = _keyed(docs, id_col, text_col)
    first = stored(texts.mapInArrow(recipes, "id long, row long, recipe binary, text_sha256 string").withColumn("number", F.monotonically_increasing_id()), "recipes")
    repeated = first.groupBy("recipe").count().where("count > 1").select("recipe")
    candidates = stored(first.join(repeated, "recipe", "left_semi"), "repeated-recipes")

    wanted = candidates.select("id", "row").distinct()
    # Their list grows with the corpus, so it is never broadcast; as the build side of a hash join it spares sorting the texts.
    again = texts.alias("t").join(wanted.alias("w").hint("shuffle_hash"), _same_row("t", "w"), "left_semi")
    used = stored(again.mapInArrow(contents, "id long, row long, place int, digest binary, content binary"), "chunks")
    # Nearly always a digest has one content.  Where it has several, the further ones are numbered, which makes the identifiers exact.
    distinct = used.select("digest", "content").distinct()
    unclear = stored(distinct.groupBy("digest").count().where("count > 1").select("digest"), "unclear-digests")
    number = F.row_number().over(Window.partitionBy("digest").orderBy("content"))
    further = used.join(unclear, "digest", "left_semi").select("digest", "content").distinct().withColumn("further", number).where("further > 1")
    further = stored(further, "further-contents")
    named = used.join(further, ["digest", "content"], "left").select("id", "row", F.struct("place", "digest", F.coalesce("further", F.lit(1)).alias("further")).alias("chunk"))
    # As a set, since rows with the same id and text give the same chunks.
    verified = named.groupBy("id", "row").agg(F.sort_array(F.collect_set("chunk")).alias("identifiers"))

    member = candidates.alias("c").join(verified.alias("v"), _same_row("c", "v")).select("c.id", "c.number", "v.identifiers")
    order = F.struct(F.col("id").isNull().alias("none"), "id", "number")
    groups = member.groupBy("identifiers").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("size"))
    decided = member.join(groups, "identifiers").select("number", F.col("first.id").alias("keep_id"), F.col("first.number").alias("keep_number"), "size")
    out = first.join(decided, "number", "left")
    return out.select(
        F.col("id").alias(id_col),
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_number", "number") == F.col("number")).alias("kept"),
        "text_sha256",
        F.col("row").alias("text_hash"),
    )
