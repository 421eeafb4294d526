"""Web archives in Zstandard: one frame for each WARC record, with a dictionary in front.

An archive begins with a skippable frame that holds the compression
dictionary.  Each record is a frame of its own, so that a reader needs memory
for one record and can stop or continue anywhere.  Archives are written by
Spark's tasks to a folder that all executors share.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import text_session

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
#: Payloads below this size are always stored in full.
SMALLEST_REVISIT = 100
READ_BYTES = 1 << 20
_LENGTH = re.compile(rb"^Content-Length: *(\d+) *$", re.I | re.M)


class BrokenArchive(ValueError):
    """An archive whose frames, headers or lengths are not as they should be."""


def _file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if "://" not in folder and not folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), folder
    if folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/*", "/", folder)
    return pyarrow.fs.FileSystem.from_uri(folder)


def dictionary(samples: list[bytes], size: int = 16_384) -> bytes:
    """A raw dictionary made of the beginnings of some payloads, which is where pages are most alike."""
    share = size // max(1, len(samples))
    return b"".join(x[:share] for x in samples)[-size:]


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: a response, or a revisit that names the record with the same payload."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Target-URI": re.sub(r"[\r\n]+", " ", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": str(len(payload)),
    }
    body = payload
    if refers_to is not None:
        headers |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        body = b""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and body of one record; raises :class:`BrokenArchive` if a length or border is wrong."""
    head, border, rest = data.partition(b"\r\n\r\n")
    length = _LENGTH.search(head)
    if not border or not head.startswith(b"WARC/1.") or not length:
        raise BrokenArchive("a record lacks its version, its length or the end of its headers")
    body = rest[: int(length[1])]
    if len(body) != int(length[1]) or rest[len(body) :] != b"\r\n\r\n":
        raise BrokenArchive("a record is not as long as its header says")
    pairs = (line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return dict(x if len(x) == 2 else (x[0].rstrip(":"), "") for x in pairs), body


def _exactly(stream, size: int) -> bytes:
    data = stream.read(size)
    if len(data) != size:
        raise BrokenArchive("the archive ends within a frame")
    return data


def read_records(stream) -> Iterator[bytes]:
    """The records of an open archive, one frame at a time."""
    magic, size = struct.unpack("<II", _exactly(stream, 8))
    if magic != DICTIONARY_FRAME:
        raise BrokenArchive("the archive does not begin with a dictionary")
    words = _exactly(stream, size)
    if words[:4] == ZSTD_FRAME:  # the dictionary may itself be compressed
        words = zstandard.ZstdDecompressor().decompress(words)
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))
    waiting = stream.read(READ_BYTES)
    while waiting:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not waiting:
                raise BrokenArchive("the archive ends within a record")
            parts.append(frame.decompress(waiting))
            waiting = frame.unused_data if frame.eof else stream.read(READ_BYTES)
        yield b"".join(parts)
        waiting = waiting or stream.read(READ_BYTES)


def with_revisits(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to``: the smallest id with the same payload, null for that page itself."""
    pages = pages.withColumn("payload_digest", F.sha2(F.col(payload_col), 256))
    large = pages.where(F.length(payload_col) >= SMALLEST_REVISIT)
    groups = large.groupBy("payload_digest").agg(F.min(id_col).alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    refers = F.when(~F.col(id_col).eqNullSafe(F.col("first_id")), F.col("first_id"))
    return pages.join(groups, "payload_digest", "left").withColumn("refers_to", refers).drop("first_id", "copies")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", level: int = 3) -> DataFrame:
    """Write a record for every page to archives in ``folder``, and return the table of archives (``file``, ``records``).

    Payloads are the UTF-8 bytes of ``payload_col`` (null: empty).  Of records
    with equal payloads of at least 100 bytes, the one with the smallest id is
    a response and the others revisit it; smaller payloads are all responses.
    Rows that repeat the smallest id are all responses.  A null id is larger
    than all others.

    Each task writes one archive under a name of its own and moves it into
    place when complete, so tasks can fail or run twice.  Without pages there are no archives.
    """
    text_session(pages)
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = with_revisits(rows, "id", "payload")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        name, count, out, compressor = f"{uuid.uuid4().hex}.warc.zst", 0, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    words = dictionary([x for x in batch["payload"].slice(0, 16).to_pylist() if x] or [b"WARC/1.1\r\nWARC-Type: response\r\n"])
                    compressor = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(words))
                    system.create_dir(path, recursive=True)
                    out = system.open_output_stream(f"{path}/.{name}")
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(words)) + words)
                out.write(compressor.compress(record(row["id"], row["url"], row["payload"], row["payload_digest"], row["refers_to"])))
                count += 1
        if out is not None:
            out.close()
            system.move(f"{path}/.{name}", f"{path}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([count], pa.int64())})

    return rows.mapInArrow(write, "file string, records long")


def read_archives(spark: SparkSession, folder: str, archives: DataFrame) -> DataFrame:
    """Read the archives named in ``archives.file``: headers and body of each record, checked against their lengths.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and ``payload`` (null for revisits).
    The digest and length of a stored payload must agree with its headers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        number = lambda x: int(x[len("<urn:page:") : -1]) if len(x) > len("<urn:page:>") else None
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows, size = [], 0
                with system.open_input_stream(f"{path}/{name}") as stream:
                    for data in read_records(stream):
                        headers, body = parse_record(data)
                        full = headers["WARC-Type"] == "response"
                        digest, length = headers["WARC-Payload-Digest"].removeprefix("sha256:"), int(headers["X-Payload-Length"])
                        if full and (len(body) != length or hashlib.sha256(body).hexdigest() != digest):
                            raise BrokenArchive(f"the payload of {headers['WARC-Record-ID']} is not the one that was stored")
                        refers = number(headers["WARC-Refers-To"]) if not full else None
                        rows.append((number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"], refers, length, digest, body if full else None))
                        size += len(body)
                        if size > 8 * READ_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    # A number of partitions keeps adaptive execution from reading all archives in one task: their names are small.
    named = archives.select("file").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file")
    return named.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
