"""CSV exports in and out.

Raw exports are read as text by header, their header names normalised and
bound by name, then cast; values stay exactly as written (no trimming).  The
clean-lines CSV writes dates as ISO text and the loss flag as 0 or 1.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.headers import normalize_name
from orderlens.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, EXPORT_COLUMNS

# Text that a CSV export uses for a missing value, read as null.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "None", "nan", "NaN"]

_TYPES = {"row_id": "bigint", "sales": "double", "quantity": "int", "discount": "double", "profit": "double"}


def read_orders_csv(
    spark: SparkSession,
    candidates: list[str],
    encoding: str = "ISO-8859-1",
    null_tokens: list[str] = NULL_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read the first candidate path that exists as a CSV export with a header.

    Header names are normalised (see :func:`orderlens.functions.normalize_name`)
    and matched to the export columns without regard to case; two headers that
    normalise to the same name are an error.  Numbers are cast with
    ``try_cast``; ``null_tokens`` become null.  Landing columns come from the
    scan: the file name, a position that increases along each file, and the
    file's modification time.  ``multi_line`` allows quoted newlines but stops
    files from being split.
    """
    errors = []
    for path in candidates:
        try:
            df = (
                spark.read.option("header", True)
                .option("encoding", encoding)
                .option("escape", '"')
                .option("multiLine", multi_line)
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .option("inferSchema", False)
                .csv(path)
            )
            df.schema  # resolve now, so a missing path moves on to the next candidate
        except AnalysisException as exc:
            errors.append(f"{path}: {exc.getCondition() or exc}")
            continue
        return _bind_export(df, null_tokens)
    raise FileNotFoundError("no candidate export exists: " + "; ".join(errors or candidates))


def _bind_export(df: DataFrame, null_tokens: list[str]) -> DataFrame:
    names = [normalize_name(c) for c in df.columns]
    lowered = [n.lower() for n in names]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"header names collide after normalisation: {names}")
    renamed = df.toDF(*lowered)
    missing = [c for c in EXPORT_COLUMNS if c not in lowered]
    if missing:
        raise ValueError(f"export lacks columns {missing}")

    def value(c: str):
        text = F.when(~F.col(c).isin(null_tokens), F.col(c))
        return text.try_cast(_TYPES[c]) if c in _TYPES else text

    return renamed.select(
        *[value(c).alias(c) for c in EXPORT_COLUMNS],
        F.col("_metadata.file_name").alias("source_file"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("_metadata.file_modification_time").alias("ingested_at"),
    )


#: Stands for null in clean-line files; texts that look like it get one more backslash.
NULL_TEXT = "\\N"


def to_export_types(lines: DataFrame) -> DataFrame:
    """Clean lines as CSV-friendly text: ISO dates and a 0 or 1 loss flag."""
    kinds = dict(lines.dtypes)
    return lines.select(
        *[
            F.date_format(c, "yyyy-MM-dd").alias(c)
            if c in ("order_date", "ship_date")
            else F.col(c).cast("int").alias(c)
            if c == "is_loss"
            else F.when(F.col(c).rlike(r"^\\+N\z"), F.concat(F.lit("\\"), F.col(c))).otherwise(F.col(c)).alias(c)
            if kinds[c] == "string"
            else F.col(c)
            for c in CLEAN_COLUMNS
        ]
    )


def write_clean_csv(lines: DataFrame, path: str) -> None:
    """Overwrite a CSV dataset of the clean lines, UTF-8 with a header, values untrimmed."""
    (
        to_export_types(lines)
        .toDF(*["_".join("ID" if w == "id" else w.capitalize() for w in c.split("_")) for c in CLEAN_COLUMNS])
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", NULL_TEXT)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean-lines CSV back with the clean schema (the loss flag from 0 or 1)."""
    schema = CLEAN_SCHEMA
    text_schema = ", ".join(
        f"{f.name} {'int' if f.name == 'is_loss' else f.dataType.simpleString()}" for f in schema.fields
    )
    df = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("nullValue", NULL_TEXT)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(text_schema)
        .csv(path)
    )
    texts = {
        f.name: F.when(F.col(f.name).rlike(r"^\\{2,}N\z"), F.substring(f.name, 2, 1 << 30)).otherwise(F.col(f.name))
        for f in schema.fields
        if f.dataType.simpleString() == "string"
    }
    return df.withColumns(texts | {"is_loss": F.col("is_loss") == 1})
