"""CSV exports for downstream systems, with RFC 4180 quoting, UTF-8 encoding and a header in every file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's defaults trim whitespace, escape with backslashes, drop quoted NUL characters and truncate microseconds.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Limit file size because CSV files with quoted line breaks are not splittable on read.
ROWS_PER_FILE = 1_000_000


def export_csv(df: DataFrame, path: str, order_by: Sequence[Column | str] = ()) -> None:
    """Overwrite the CSV directory at ``path``. With ``order_by``, rows are sorted across files in filename order."""
    output_df = df.orderBy(*order_by) if order_by else df
    output_df.write.mode("overwrite").options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, treating empty fields as null and failing on malformed records."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
