"""Header CSV folders.

Writing produces a folder of part files with a header line and no index column. Fields holding the
separator or a quote are quoted and inner quotes are doubled; nulls are empty fields; outer white
space is kept; timestamps are ISO-8601 with microseconds in UTC, so every value round-trips.

Reading takes an explicit schema. Every field is first read as text, missing-value markers become
null, and each column is then cast with ``try_cast``. A row whose line is malformed, or whose
non-null text does not parse as the declared type, goes to a quarantine frame with the reason
instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Text that means "missing" besides the empty field.
DEFAULT_NULL_MARKERS = ("NA",)
CORRUPT_COLUMN = "_corrupt_record"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a header CSV folder at ``path``."""
    (
        df.write.mode(mode)
        .options(**_COMMON)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .csv(path)
    )


def _null_markers(c: Column, markers: Sequence[str]) -> Column:
    if not markers:
        return c
    return F.when(c.isin(*markers), F.lit(None).cast("string")).otherwise(c)


def read_csv_with_quarantine(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_markers: Sequence[str] = DEFAULT_NULL_MARKERS,
    multi_line: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read a header CSV folder with an explicit schema.

    Returns ``(rows, quarantine)``. ``rows`` has exactly ``schema``; ``quarantine`` holds the raw
    text of each rejected line (``raw``) and the reason (``malformed`` or ``bad_<column>``).
    ``multi_line`` allows quoted line breaks at the cost of splitting files by line ranges.
    """
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType(), True) for f in schema.fields]
        + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
    )
    raw = (
        spark.read.options(**_COMMON)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("multiLine", "true" if multi_line else "false")
        .option("enforceSchema", "false")
        .schema(text_schema)
        .csv(path)
    )
    text_cols = {f.name: _null_markers(F.col(f.name), null_markers) for f in schema.fields}
    parsed = {}
    for f in schema.fields:
        c = text_cols[f.name]
        if isinstance(f.dataType, T.StringType):
            parsed[f.name] = c
        elif isinstance(f.dataType, T.TimestampType):
            parsed[f.name] = F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT))
        else:
            parsed[f.name] = c.try_cast(f.dataType)
    bad_checks = [
        F.when(text_cols[f.name].isNotNull() & parsed[f.name].isNull(), F.lit("bad_" + f.name))
        for f in schema.fields
        if not isinstance(f.dataType, T.StringType)
    ]
    reason = F.coalesce(
        F.when(F.col(CORRUPT_COLUMN).isNotNull(), F.lit("malformed")),
        *bad_checks,
        *[
            F.when(parsed[f.name].isNull(), F.lit("missing_" + f.name))
            for f in schema.fields
            if not f.nullable
        ],
    )
    staged = raw.select(
        *[parsed[f.name].alias(f.name) for f in schema.fields],
        F.col(CORRUPT_COLUMN).alias("_raw"),
        reason.alias("_reason"),
    )
    rows = staged.where(F.col("_reason").isNull()).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    quarantine = staged.where(F.col("_reason").isNotNull()).select(
        F.coalesce(
            F.col("_raw"),
            F.to_json(F.struct(*[F.col(f.name).cast("string") for f in schema.fields])),
        ).alias("raw"),
        F.col("_reason").alias("reason"),
    )
    return rows, quarantine


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_markers: Sequence[str] = DEFAULT_NULL_MARKERS,
) -> DataFrame:
    """Read a header CSV folder.

    With a schema, rows that do not fit it are left out (see ``read_csv_with_quarantine`` to keep
    them). Without one, types are inferred from the data, which costs an extra pass over the files.
    """
    if schema is not None:
        rows, _ = read_csv_with_quarantine(spark, path, schema, null_markers)
        return rows
    inferred = (
        spark.read.options(**_COMMON)
        .option("inferSchema", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return inferred.select(
        *[
            _null_markers(F.col(c), null_markers).alias(c)
            if isinstance(inferred.schema[c].dataType, T.StringType)
            else F.col(c)
            for c in inferred.columns
        ]
    )
