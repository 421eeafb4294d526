"""Landed CSV export files of several senders as one typed table, broken records included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schemas import EXPORT_COLUMNS, RAW_SCHEMA

BROKEN = "broken_record"
#: Stands for an empty field while a file is parsed, so that it differs from a pair of quotes.
MISSING = "\x01"


def read_export_folder(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """All records of the export files under ``folder``, each file read in its declared encoding.

    A file lies in ``source_file=<name>/``; ``files`` lists each ``source_file``
    with its ``encoding``, UTF-8 or ISO-8859-1.  Header names vary, but the
    twenty columns come in their usual order.  An empty field is null and a
    pair of quotes is an empty text; nothing is trimmed.  A record without
    exactly twenty fields keeps its text in ``broken_record`` and has null in
    all columns, and so has a number that cannot be read in its own column.

    All files are read in one scan.  ISO-8859-1 gives every byte a character, so
    texts in UTF-8 are put together again from those characters.
    """
    columns = ", ".join(f"{c} string" for c in [*EXPORT_COLUMNS, BROKEN])
    options = {"header": True, "encoding": "ISO-8859-1", "multiLine": True, "lineSep": "\n", "escape": '"', "nullValue": MISSING, "emptyValue": "",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN}
    records = spark.read.options(**options).schema(f"{columns}, source_file string").csv(folder)
    read = records.join(files.select("source_file", "encoding"), "source_file", "left")

    def value(c: str):
        text = F.when(F.upper("encoding") == "UTF-8", F.make_valid_utf8(F.encode(c, "ISO-8859-1").cast("string"))).otherwise(F.col(c))
        return text if c == BROKEN else F.when(F.col(BROKEN).isNull(), text.try_cast(RAW_SCHEMA[c].dataType))

    return read.select("source_file", *[value(c).alias(c) for c in [*EXPORT_COLUMNS, BROKEN]])
