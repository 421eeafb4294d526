"""Find the windows of a document that also begin in a document with a smaller id.

A window is ``length`` consecutive symbols (bytes or words) of one document.
All windows of a corpus are far too many to shuffle, so each is represented by
its *anchor*: the smallest hash among the short runs of symbols inside it.
Equal windows have equal anchors at equal places, which makes the anchors a
cover sample: no equal pair is missed.  Neighbouring windows mostly share an
anchor and form one segment.

1. *Segments.*  One packed row per anchor and segment fingerprint goes to the
   anchor's bucket.  Where a smaller document has the whole segment, all its
   windows are repeated.  Where an anchor has one fingerprint only, none is.
2. *Pieces.*  What remains are borders of repeated passages: the same anchor
   in differing surroundings.  Only there is text sent, once for each distinct
   surrounding, and an exact search (``find``) compares windows bucket by bucket.

Rows that many documents share are settled where they are read: within a batch
only the smallest id is sent on, and the others know that they are repeats.
Anchors with very many surroundings are dealt out window by window instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import arrays
from orderlens.llm.storage import buckets as bucket_count
from orderlens.llm.storage import stored, text_session

NO_ID = (1 << 63) - 1
#: Distinct surroundings of one anchor above which its windows are dealt out one by one.
MANY_SURROUNDINGS = 2000
#: Symbols of text that the exact search holds at a time.
SHARD_BYTES = 1 << 18

_TYPES = {"id": np.int64, "row": np.uint32, "count": np.uint32, "at": np.uint32, "windows": np.uint16, "anchor": np.uint64, "part": np.uint32}
_COMMON = ("id", "row", "count", "at", "windows")
#: ``part`` is the half of an anchor that its bucket doesn't tell.
_DEALT = "bucket int, home int, " + ", ".join(f"{c} binary" for c in (*_COMMON, "anchor", "part", "segment"))
_REPLY = "home int, " + ", ".join(f"{c} binary" for c in (*_COMMON, "anchor"))
_PIECES = "bucket int, home int, " + ", ".join(f"{c} binary" for c in (*_COMMON, "anchor", "size", "text"))


@dataclass(frozen=True)
class Unit:
    """What a window is made of: ``words`` or single bytes, how many, and how many make an anchor."""

    words: bool
    length: int
    anchor: int

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the symbols, their first and last byte positions, and each document's first symbol."""
        if self.words:
            starts, ends, hashes, first = arrays.words(data, offsets)
            return hashes, starts, ends, first
        at = np.arange(len(data))
        return arrays.BYTE_VALUES[data], at, at + 1, offsets


def _segments(symbols: np.ndarray, first: np.ndarray, unit: Unit) -> tuple[np.ndarray, ...]:
    """Document, first window, number of windows, anchor and fingerprint of each segment."""
    count = len(symbols) - unit.length + 1
    if count <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    anchor = arrays.window_minima(arrays.mix(arrays.window_hashes(symbols, unit.anchor)), unit.length - unit.anchor + 1)
    whole = arrays.window_hashes(symbols, unit.length)
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = document[:count] == document[unit.length - 1 :]
    new = np.ones(count, bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (document[1:count] != document[: count - 1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], count)
    keep = inside[starts]
    starts, ends = starts[keep], ends[keep]
    if len(starts) and (ends - starts).max() > unit.length:  # in periodic text one anchor would run on
        parts = -(-(ends - starts) // unit.length)
        index = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, ends = np.repeat(starts, parts) + index * unit.length, np.repeat(ends, parts)
        ends = np.minimum(ends, starts + unit.length)
    # The first and last window overlap or touch, so together they fix every window between them.
    segment = arrays.mix(whole[starts] ^ arrays.mix(whole[ends - 1] + (ends - starts).astype(np.uint64)))
    owner = document[starts]
    return owner, starts - first[owner], ends - starts, anchor[starts], segment


def _bucket(anchor: np.ndarray, buckets: int) -> np.ndarray:
    return ((anchor >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _home(ids: np.ndarray, rows: np.ndarray, buckets: int) -> np.ndarray:
    return (ids ^ rows.astype(np.int64)) % buckets


def _packed(to: np.ndarray, document: np.ndarray, ids: np.ndarray, rows: np.ndarray, schema: pa.Schema, key: str, **columns) -> pa.RecordBatch:
    """One row per value of ``to``, named ``key``, with the columns of its entries packed; each document is named once."""
    order = np.lexsort((document, to))
    to, document, columns = to[order], document[order], {k: v[order] for k, v in columns.items()}
    starts = arrays.run_starts(to)
    out: dict[str, list] = {name: [] for name in schema.names}
    for low, high in zip(starts, np.append(starts[1:], len(to))):
        own = document[low:high]
        heads = arrays.run_starts(own)
        values = {"id": ids[own[heads]], "row": rows[own[heads]], "count": np.diff(np.append(heads, high - low))}
        values |= {k: v[low:high] for k, v in columns.items()}
        for name in schema.names:
            if name in ("bucket", "home"):
                out[name].append(int(to[low]) if name == key else None)
            elif name == "text":
                out[name].append(b"".join(values[name]) if name in values else b"")
            else:
                out[name].append(arrays.to_blob(values[name].astype(_TYPES.get(name, np.uint64))) if name in values else b"")
    return pa.RecordBatch.from_pydict(out, schema=schema)


def _unpacked(table: pa.Table, *columns: str) -> dict[str, np.ndarray]:
    """The entries of packed rows, with the id and row of each entry's document."""
    out = {c: arrays.from_blobs(table[c], _TYPES.get(c, np.uint64)) for c in (*_COMMON, *columns)}
    count = out.pop("count")
    out["id"], out["row"] = np.repeat(out["id"], count), np.repeat(out["row"], count)
    return out


def _arrow_schema(ddl: str) -> pa.Schema:
    types = {"int": pa.int32(), "binary": pa.binary(), "long": pa.int64()}
    return pa.schema([(n, types[t]) for n, t in (x.split() for x in ddl.split(", "))])


def _deal_segments(unit: Unit, buckets: int) -> Callable:
    schema = _arrow_schema(_DEALT)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.regrouped(batches):
            data, offsets = arrays.text_bytes(batch["text"])
            ids, rows = batch["id"].to_numpy(), batch["row"].to_numpy().astype(np.uint32)
            parts = []
            for low, high in arrays.blocks(offsets):
                symbols, _, _, first = unit.symbols(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
                document, *rest = _segments(symbols, first, unit)
                parts.append((document + low, *rest))
            if not parts:
                continue
            document, at, windows, anchor, segment = map(np.concatenate, zip(*parts))
            repeat = ids[document] > arrays.smallest_of_equals(anchor ^ segment, ids[document])
            send = ~repeat
            yield _packed(_bucket(anchor[send], buckets), document[send], ids, rows, schema, "bucket", at=at[send], windows=windows[send], part=anchor[send] & np.uint64(0xFFFFFFFF), segment=segment[send])
            if repeat.any():
                own = document[repeat]
                known = _packed(_home(ids, rows, buckets)[own], own, ids, rows, schema, "home", at=at[repeat], windows=windows[repeat], anchor=np.zeros(len(own)))
                at_bucket = pa.array(np.arange(known.num_rows) % buckets, pa.int32())
                yield known.set_column(0, "bucket", at_bucket)

    return deal


def _reply(entries: dict[str, np.ndarray], keep: np.ndarray, buckets: int, **changed) -> pa.Table:
    """Entries as packed rows for the documents' own buckets."""
    schema = _arrow_schema(_REPLY)
    entries = {k: v[keep] for k, v in (entries | changed).items()}
    if not keep.any():
        return schema.empty_table()
    order = np.lexsort((entries["row"], entries["id"]))
    entries = {k: v[order] for k, v in entries.items()}
    ids, rows = entries["id"], entries["row"]
    new = np.concatenate([[True], (ids[1:] != ids[:-1]) | (rows[1:] != rows[:-1])])
    document, heads = np.cumsum(new) - 1, np.flatnonzero(new)
    packed = _packed(_home(ids, rows, buckets), document, ids[heads], rows[heads], schema, "home", at=entries["at"], windows=entries["windows"], anchor=entries["anchor"])
    return pa.Table.from_batches([packed])


def _compare_segments(buckets: int, many: int) -> Callable:
    def compare(table: pa.Table) -> pa.Table:
        known = table.filter(pa.compute.is_valid(table["home"]))
        table = table.filter(pa.compute.is_null(table["home"]))
        known = known.select(_arrow_schema(_REPLY).names)
        if not table.num_rows:
            return known
        e = _unpacked(table, "part", "segment")
        e["anchor"] = e.pop("part").astype(np.uint64)
        key = arrays.mix(e["anchor"]) ^ e["segment"]
        repeat = e["id"] > arrays.smallest_of_equals(key, e["id"])
        _, one, back = np.unique(key, return_index=True, return_inverse=True)
        _, same, surroundings = np.unique(e["anchor"][one], return_inverse=True, return_counts=True)
        surroundings = surroundings[same][back]
        ask = ~repeat & (surroundings > 1)
        bucket = np.uint64(table["bucket"][0].as_py() + 1)
        asked = (bucket << np.uint64(33)) | (e["anchor"] << np.uint64(1)) | (surroundings > many).astype(np.uint64)
        e.pop("segment")
        return pa.concat_tables([known, _reply(e, repeat | ask, buckets, anchor=np.where(ask, asked, np.uint64(0)))])

    return compare


def _documents_of(table: pa.Table, replies: dict[str, np.ndarray]) -> np.ndarray:
    """For each reply, the index of its document in the table; equal rows share replies, which name the first of them."""
    ids, rows = table["id"].to_numpy(), table["row"].to_numpy()
    names = np.rec.fromarrays([ids, rows.astype(np.uint32)], names="a,b")
    order = np.argsort(names, kind="stable")
    wanted = np.rec.fromarrays([replies["id"], replies["row"]], names="a,b")
    return order[np.searchsorted(names[order], wanted)]


def _deal_pieces(unit: Unit, buckets: int) -> Callable:
    schema = _arrow_schema(_PIECES)

    def deal(documents: pa.Table, replies: pa.Table) -> pa.Table:
        e = _unpacked(replies, "anchor")
        ask = e["anchor"] > 0
        if not ask.any() or not documents.num_rows:
            return schema.empty_table()
        e = {k: v[ask] for k, v in e.items()}
        data, offsets = arrays.text_bytes(documents["text"])
        ids, rows = documents["id"].to_numpy(), documents["row"].to_numpy().astype(np.uint32)
        owner = _documents_of(documents, e)
        order = np.argsort(owner, kind="stable")
        owner, e = owner[order], {k: v[order] for k, v in e.items()}
        parts = []
        for low, high in arrays.blocks(offsets):
            mine = slice(*np.searchsorted(owner, [low, high]))
            if mine.start == mine.stop:
                continue
            symbols, starts, ends, first = unit.symbols(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
            document, windows, anchor = owner[mine], e["windows"][mine].astype(np.int64), e["anchor"][mine]
            begin = first[document - low] + e["at"][mine]
            many = (anchor & np.uint64(1)).astype(bool)
            count = np.where(many, windows, 1)  # pieces: each window of a frequent anchor, else all in one
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            document, many, anchor = (np.repeat(x, count) for x in (document, many, anchor))
            begin, windows = np.repeat(begin, count) + step, np.where(many, 1, np.repeat(windows, count))
            if many.any():
                anchor[many] = arrays.mix(arrays.window_hashes(symbols, unit.length)[begin[many]]) | np.uint64(1)
            byte = offsets[low]
            parts.append((document, begin - first[document - low], windows, anchor, many, starts[begin] + byte, ends[begin + windows + unit.length - 2] + byte))
        document, at, windows, anchor, many, start, end = map(np.concatenate, zip(*parts))
        repeat = np.zeros(len(at), bool)
        repeat[many] = ids[document[many]] > arrays.smallest_of_equals(anchor[many], ids[document[many]])
        out = []
        if repeat.any():
            own = document[repeat]
            known = _packed(_home(ids, rows, buckets)[own], own, ids, rows, schema, "home", at=at[repeat], windows=windows[repeat], anchor=np.zeros(len(own)))
            out.append(known.set_column(0, "bucket", pa.array(np.arange(known.num_rows) % buckets, pa.int32())))
        send = ~repeat
        view = memoryview(np.ascontiguousarray(data))
        text = np.empty(send.sum(), object)
        text[:] = [view[a:b] for a, b in zip(start[send].tolist(), end[send].tolist())]
        to = np.where(many, _bucket(anchor, buckets), (anchor >> np.uint64(33)).astype(np.int64) - 1)
        out.append(_packed(to[send], document[send], ids, rows, schema, "bucket", at=at[send], windows=windows[send], anchor=anchor[send], size=(end - start)[send], text=text))
        return pa.Table.from_batches(out)

    return deal


def _compare_pieces(find: Callable, buckets: int) -> Callable:
    def compare(table: pa.Table) -> pa.Table:
        names = _arrow_schema(_REPLY).names
        known = table.filter(pa.compute.is_valid(table["home"])).select(names)
        table = table.filter(pa.compute.is_null(table["home"]))
        if not table.num_rows:
            return known
        e = _unpacked(table, "anchor", "size")
        data, _ = arrays.text_bytes(table["text"])
        size = e.pop("size").astype(np.int64)
        start = np.cumsum(size) - size
        order = np.lexsort((e["id"], e["anchor"]))
        e, size, start = {k: v[order] for k, v in e.items()}, size[order], start[order]
        heads = arrays.run_starts(e["anchor"])
        filled = np.append(np.cumsum(size) - size, size.sum())
        out, low = [known], 0
        while low < len(size):  # whole anchors, about SHARD_BYTES of text at a time
            high = heads[heads > low]
            high = np.append(high, len(size))
            high = int(high[max(0, np.searchsorted(filled[high], filled[low] + SHARD_BYTES, "right") - 1)])
            windows = e["windows"][low:high].astype(np.int64)
            pieces = [data[a : a + n] for a, n in zip(start[low:high].tolist(), size[low:high].tolist())]
            found = np.flatnonzero(find(pieces, windows, e["id"][low:high]))
            if len(found):
                piece = np.repeat(np.arange(low, high), windows)[found]
                at = e["at"][piece] + found - (np.cumsum(windows) - windows)[piece - low]
                new = np.flatnonzero(np.concatenate([[True], (piece[1:] != piece[:-1]) | (at[1:] != at[:-1] + 1)]))
                length = np.diff(np.append(new, len(at)))
                spans = {"id": e["id"][piece[new]], "row": e["row"][piece[new]], "at": at[new], "windows": length, "anchor": np.zeros(len(new))}
                out.append(_reply(spans, np.ones(len(new), bool), buckets))
            low = high
        return pa.concat_tables(out)

    return compare


def covered_symbols(at: np.ndarray, windows: np.ndarray, first: int, count: int, length: int) -> np.ndarray:
    """Which of ``count`` symbols lie in a window that begins in one of the runs ``at .. at + windows``."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, at - first, 1)
    np.add.at(change, at - first + windows + length - 1, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, id_col: str, text_col: str, unit: Unit, find: Callable, remove: Callable, schema: str) -> DataFrame:
    """Apply ``remove`` to every document and the runs of its windows that begin in a smaller document too.

    ``find(pieces, windows, ids)`` says for every window of the given texts
    whether it occurs in one with a smaller id.  ``remove(texts, runs)``
    gets a list of texts (bytes) and for each None or the arrays of run starts
    and lengths, and returns the columns of ``schema``, which follow ``id_col``.
    """
    buckets = bucket_count(text_session(docs))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).bitwiseAND(0xFFFFFFFF).alias("row"), text.alias("text"))
    dealt = texts.mapInArrow(_deal_segments(unit, buckets), _DEALT)
    settled = stored(dealt.groupBy("bucket").applyInArrow(_compare_segments(buckets, MANY_SURROUNDINGS), _REPLY), "repeated-segments")

    at_home = texts.withColumn("home", F.pmod(F.col("id").bitwiseXOR(F.col("row")), F.lit(buckets)).cast("int"))
    pieces = at_home.groupBy("home").cogroup(settled.groupBy("home")).applyInArrow(_deal_pieces(unit, buckets), _PIECES)
    borders = pieces.groupBy("bucket").applyInArrow(_compare_pieces(find, buckets), _REPLY)

    names = [x.strip().split()[0] for x in schema.split(",")]

    def finish(documents: pa.Table, replies: pa.Table) -> pa.Table:
        e = _unpacked(replies, "anchor")
        known = e["anchor"] == 0
        e = {k: v[known] for k, v in e.items()}
        owner = _documents_of(documents, e) if len(e["id"]) else np.zeros(0, np.int64)
        order = np.argsort(owner, kind="stable")
        owner, at, windows = owner[order], e["at"][order].astype(np.int64), e["windows"][order].astype(np.int64)
        runs: list = [None] * documents.num_rows
        starts = arrays.run_starts(owner)
        for low, high in zip(starts.tolist(), np.append(starts[1:], len(owner)).tolist()):
            runs[owner[low]] = (at[low:high], windows[low:high])
        same: dict = {}
        for i, key in enumerate(zip(documents["id"].to_pylist(), documents["row"].to_pylist())):
            runs[i] = runs[same.setdefault(key, i)]
        values = remove(documents["text"].cast(pa.binary()).to_pylist(), runs)
        ids = documents["id"]
        return pa.table([pa.compute.if_else(pa.compute.equal(ids, NO_ID), None, ids), *values], names=["id", *names])

    done = at_home.groupBy("home").cogroup(settled.unionByName(borders).groupBy("home")).applyInArrow(finish, f"id long, {schema}")
    return done.withColumnRenamed("id", id_col)
