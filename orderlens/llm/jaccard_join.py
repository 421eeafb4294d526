"""Groups of documents whose sets of word shingles are alike, by exact Jaccard similarity.

1. Documents with equal sets become one class.  Alike sets share several
   shingles among their rarest ones, in any common order of shingles, so only
   those few are shuffled.  A class that has too few of them in common with
   others is settled.  The rest, connected by such shingles, form neighbourhoods.
2. Within a neighbourhood, a T-occurrence search finds the partners of each
   class: short inverted lists are merged, the long ones are only probed for
   the candidates that remain.  Sets are compared only with those of a fitting
   size, in blocks that bound the memory of a task.  Every link is counted once,
   but only those that connect a group are passed on, never all its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import arrays
from orderlens.llm.repeats import NO_ID
from orderlens.llm.storage import stored, text_session
from orderlens.operators.graph import connected_components

#: Shingles in a block of documents; a task compares two blocks at a time.
BLOCK_SHINGLES = 1_500_000
#: Documents whose shingles give the order from rare to frequent.  Any order gives the same result.
ORDER_SAMPLE = 2000


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts one after the other, and where each text's begin."""
    data, offsets = arrays.text_bytes(texts)
    sets, sizes = [np.zeros(0, np.uint64)], [0]
    for low, high in arrays.blocks(offsets):
        _, _, hashes, first = arrays.words(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], lower=True)
        shingles = arrays.mix(arrays.window_hashes(hashes, words))
        for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
            own = shingles[begin : end - words + 1] if end - begin >= words else arrays.mix(arrays.window_hashes(hashes[begin:end], end - begin)) if end > begin else shingles[:0]
            sets.append(np.unique(own))
            sizes.append(len(sets[-1]))
    return np.concatenate(sets), np.cumsum(sizes)


def _needed(size: np.ndarray, share: tuple[int, int]) -> np.ndarray:
    """The least overlap of a set of this size with any set it is like."""
    return -(-size * share[0] // share[1])


def _common(size: np.ndarray, share: tuple[int, int]) -> np.ndarray:
    """How many of their rarest shingles two alike sets of at least this size have in common at least."""
    return np.minimum(_needed(size, share), np.maximum(1, (size - _needed(size, share)) // 2))


class InvertedLists:
    """Sets of shingles by shingle, for the search of all sets with a given overlap."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(x) for x in sets])
        owner, values = np.repeat(np.arange(len(sets)), self.sizes), np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        starts = arrays.run_starts(values[order])
        self.owner, self.borders = owner[order], np.append(starts, len(values))
        places = np.empty(len(values), np.int64)
        places[order] = np.repeat(np.arange(len(starts)), np.diff(self.borders))
        self.lists = np.split(places, np.cumsum(self.sizes)[:-1])

    def alike(self, query: int, asked: np.ndarray, share: tuple[int, int]) -> np.ndarray:
        """The sets marked in ``asked`` whose similarity with set ``query`` is at least ``share``."""
        own = self.lists[query]
        length = self.borders[own + 1] - self.borders[own]
        own = own[np.argsort(length, kind="stable")]
        least = int(_needed(self.sizes[query], share))
        long = min(least - 1, int(least / (0.02 * np.log2(length.max() + 1) + 1)))  # so many lists are skipped at first
        short = own[: len(own) - long]
        merged = np.concatenate([self.owner[self.borders[i] : self.borders[i + 1]] for i in short.tolist()])
        times = np.bincount(merged, minlength=len(self.sizes))
        found = np.flatnonzero((times >= least - long) & asked)
        overlap = times[found]
        for i in own[len(own) - long :].tolist():
            if not len(found):
                break
            members = self.owner[self.borders[i] : self.borders[i + 1]]
            overlap = overlap + (members[np.minimum(np.searchsorted(members, found), len(members) - 1)] == found)
        union = self.sizes[query] + self.sizes[found] - overlap
        return found[share[1] * overlap >= share[0] * union]


def links_between(sets: list[np.ndarray], weights: np.ndarray, right: np.ndarray, share: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the weight of its partners, and a set it is connected with (itself, if it is the group's first).

    Sets marked in ``right`` are compared with the others only; if none is marked, all are compared with each other.
    """
    lists, partners, group = InvertedLists(sets), np.zeros(len(sets), np.int64), np.arange(len(sets))
    asked = right if right.any() else np.ones(len(sets), bool)
    for query in np.flatnonzero(~right).tolist():
        found = lists.alike(query, asked, share)
        found = found[found != query]
        partners[query] += weights[found].sum()
        if right.any():
            partners[found] += weights[query]
        groups = np.unique(group[np.append(found, query)])
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
    return partners, group


def _frequent_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles found several times in a bounded sample of the documents, with how often."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.regrouped(batches):
            yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(batch["text"], words)[0].view(np.int64))], ["shingle"])

    sample = texts.orderBy(F.xxhash64("id", "row")).limit(ORDER_SAMPLE).select("text").mapInArrow(shingles, "shingle long")
    found = sample.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 2").toArrow()
    hashes = found["shingle"].to_numpy().view(np.uint64)
    return np.sort(hashes), found["times"].to_numpy()[np.argsort(hashes)]


def group_alike(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, share: tuple[int, int] = (85, 100)) -> DataFrame:
    """Connect documents whose shingle sets have a Jaccard similarity of at least ``share`` (a fraction).

    A set holds the distinct sequences of ``words`` words, A-Z lower-cased;
    a shorter text is one shingle.  Returns one row per input row: the id,
    ``n_shingles``, ``component_id`` (the smallest id it is connected to),
    ``n_links`` (other documents that it is alike), ``kept`` (for one document of
    each component) and ``text_hash``, Spark's xxhash64 of the text.

    Null texts and texts without words have no shingles and are connected
    with nothing.  A null id counts as larger than all others, and is the
    component of rows connected with no other id.  Rows with the same id and
    text are one document.  Other columns are ignored, whatever their names.
    """
    spark = text_session(docs)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("row"), text.alias("text"))
    order = spark.sparkContext.broadcast(_frequent_shingles(texts, words))  # bounded by the sample

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, times = order.value
        for batch in arrays.regrouped(batches):
            values, first = shingle_sets(batch["text"], words)
            rank = np.zeros(len(values), np.int64)
            if len(frequent):
                place = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
                rank = np.where(frequent[place] == values, times[place], 0)
            size, classes, out = np.diff(first), [], [np.zeros(0, np.uint64)]
            least = _common(_needed(size, share), share)  # a partner may be smaller, and then fewer are enough
            for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
                own = values[low:high]
                classes.append(hashlib.sha256(own).digest()[:16] if len(own) else None)
                # A stable sort by rank: equal ranks keep the order of the hashes.
                out.append(own[np.argsort(rank[low:high], kind="stable")][: len(own) - int(_needed(len(own), share)) + int(_common(len(own), share))] if len(own) else own)
            offsets = pa.array(np.cumsum([0, *map(len, out[1:])]), pa.int32())
            rare = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(out).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["row"], pa.array(size), pa.array(classes, pa.binary()), pa.array(least), rare], ["id", "row", "n_shingles", "class", "common", "rare"])

    sized = stored(texts.mapInArrow(rarest, "id long, row long, n_shingles long, class binary, common long, rare array<long>"), "shingle-sets")
    prefixes = sized.where("class is not null").select("class", "common", F.explode("rare").alias("shingle"))
    # Copies of a text are in one class, so a shingle counts as shared only if its classes differ.
    name = F.xxhash64("class")
    shared = prefixes.groupBy("shingle").agg(F.min(name).alias("one"), F.max(name).alias("other")).where("one != other").select("shingle")
    met = stored(prefixes.join(shared, "shingle", "left_semi").distinct(), "shared-shingles")
    enough = met.groupBy("class").agg(F.count(F.lit(1)).alias("n"), F.first("common").alias("common")).where("n >= common").select("class")
    left = met.join(enough, "class", "left_semi").select("class", "shingle")
    least = left.groupBy("shingle").agg(F.min("class").alias("least"))
    near = connected_components(left.join(least, "shingle").select("class", "least").distinct(), "class", "least")

    members = sized.where("class is not null").select("class", "id", "row", "n_shingles").distinct()
    classes = members.groupBy("class").agg(F.min(F.struct("id", "row")).alias("first"), F.count(F.lit(1)).alias("n"), F.first("n_shingles").alias("size"))
    # Alike sets are in the same band of sizes or in neighbouring ones.
    band = F.floor(F.log(F.col("size").cast("double")) / (math.log(share[1] / share[0]) * (1 + 1e-9))).cast("int") if share[0] < share[1] else F.col("size").cast("int")
    placed = classes.join(near, F.col("class") == F.col("node")).select("class", "n", "size", "component", band.alias("band"), F.col("first.id").alias("id"), F.col("first.row").alias("row"))
    placed = stored(placed, "neighbourhoods")
    blocks = placed.groupBy("component", "band").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    above = blocks.select("component", (F.col("band") - 1).alias("band"), F.col("blocks").alias("blocks_above"))
    below = blocks.select("component", (F.col("band") + 1).alias("band"), F.col("blocks").alias("blocks_below"))
    sides = placed.join(blocks, ["component", "band"]).join(above, ["component", "band"], "left").join(below, ["component", "band"], "left")
    sides = sides.withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    numbers = lambda low, count: F.when(count > low, F.sequence(low, count - 1)).otherwise(F.array().cast("array<int>"))
    nothing = F.lit(0)
    pair = lambda i, j, up, right: F.struct(i.alias("i"), j.alias("j"), F.lit(up).alias("up"), right.alias("right"))
    own = F.col("block")
    tasks = F.concat(
        F.transform(numbers(nothing, F.col("blocks")), lambda x: pair(F.least(x, own), F.greatest(x, own), False, own > x)),
        F.transform(numbers(nothing, F.coalesce("blocks_above", nothing)), lambda x: pair(own, x, True, F.lit(False))),
        F.transform(numbers(nothing, F.coalesce("blocks_below", nothing)), lambda x: pair(x, own, True, F.lit(True))),
    )
    wanted = sides.select("id", "row", "class", "n", "component", "band", tasks.alias("tasks"))

    def sets_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.regrouped(batches):
            values, first = shingle_sets(batch["text"], words)
            sets = [values[low:high].tobytes() for low, high in zip(first[:-1].tolist(), first[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["row"], pa.array(sets, pa.binary())], ["id", "row", "shingles"])

    # Few documents have a neighbour, so only their sets are worked out again and shuffled.
    again = texts.join(placed.select("id", "row"), ["id", "row"], "left_semi").dropDuplicates(["id", "row"])
    compared = again.mapInArrow(sets_again, "id long, row long, shingles binary").join(wanted, ["id", "row"]).select("class", "n", "shingles", "component", "band", F.explode("tasks").alias("x"))
    compared = compared.select("class", "n", "shingles", "component", (F.col("band") - (F.col("x.up") & F.col("x.right")).cast("int")).alias("band"), "x.up", "x.i", "x.j", "x.right")

    def search(table: pa.Table) -> pa.Table:
        right = table["right"].to_numpy()
        across = table["up"][0].as_py() or table["i"][0] != table["j"][0]
        if across and (right.all() or not right.any()):  # the other block holds no set
            return pa.table([table["class"].slice(0, 0), table["class"].slice(0, 0), pa.array([], pa.int64())], names=["a", "b", "n_links"])
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        partners, group = links_between(sets, table["n"].to_numpy(), right, share)
        some = pa.array(np.flatnonzero(partners))
        return pa.table([table["class"].take(some), table["class"].take(pa.array(group)).take(some), pa.array(partners).take(some)], names=["a", "b", "n_links"])

    links = stored(compared.groupBy("component", "band", "up", "i", "j").applyInArrow(search, "a binary, b binary, n_links long"), "links")
    groups = connected_components(links)
    counted = links.groupBy(F.col("a").alias("class")).agg(F.sum("n_links").alias("n_links"))
    named = classes.join(groups, F.col("class") == F.col("node"), "left").select("class", "n", "first", F.coalesce("component", "class").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    named = named.join(smallest, "component").join(counted, "class", "left").select("class", "smallest", (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    out = sized.drop("rare", "common").join(named, "class", "left").withColumn("smallest", F.coalesce("smallest", F.struct("id", "row")))
    known = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return out.select(
        known("id").alias(id_col),
        "n_shingles",
        known("smallest.id").alias("component_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        (F.col("smallest") == F.struct("id", "row")).alias("kept"),
        F.col("row").alias("text_hash"),
    )
