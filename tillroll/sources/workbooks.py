"""Load invoice lines from many spreadsheet files.

Tasks unzip the files and extract raw cell text; type casting and validation are Spark expressions.
An invalid file never fails the job: it gets a load status and contributes no lines.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.functions.lines import is_sale
from tillroll.schemas import PRICE_TYPE
from tillroll.sources import files, xlsx

# Serialize the xlsx module with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

YEARLY_SHEETS = ("Year 2009-2010", "Year 2010-2011")

# Spreadsheet header of each invoice line column.
HEADERS = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_ts": "InvoiceDate",
    "price": "Price",
    "customer_id": "Customer ID",
    "country": "Country",
}

# A file can be split across tasks, but each task must still decompress all of it, which limits the speedup.
BYTES_PER_SPLIT = 4 << 20
MAX_SPLITS = 16

LOAD_STATUS_SCHEMA = (
    "workbook_id bigint, file_name string, status string, reason string, content binary"
)
_EXTRACTED_SCHEMA = f"{LOAD_STATUS_SCHEMA}, sheet string, dates_from_1904 boolean, cells array<struct<kind: string, text: string>>"

# Captures a number's sign, integer digits, fractional digits and exponent.
_NUMBER_PATTERN = r"^\s*(?:(-)|\+)?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\s*$"

_SECONDS_PER_DAY = 86_400
_DAYS_FROM_1899_TO_1904 = 1462
# Seconds from 1899-12-30 to the start of year 1 and to the end of year 9999.
_TIMESTAMP_RANGE = (-693_593 * _SECONDS_PER_DAY, 2_958_466 * _SECONDS_PER_DAY - 1)


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read every ``.xlsx`` file under ``folder`` as workbook_id, file_name and content.

    Spark's file source skips empty files and names that start with ``_`` or ``.``, so its input files are compared
    with a directory listing. Empty files get empty content, and tasks read hidden files in place through an alias.
    """
    files_df = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.[xX][lL][sS][xX]",
        recursiveFileLookup=True,
    )
    workbooks_df = files_df.where("length > 0").selectExpr(
        "path AS file_name", "content"
    )
    input_paths = {urlsplit(uri).path for uri in files_df.inputFiles()}
    listed_files = (
        (uri, size)
        for uri, size in files.walk(spark, folder)
        if uri.lower().endswith(".xlsx")
    )
    if skipped_uris := [
        uri
        for uri, size in listed_files
        if not size or urlsplit(uri).path not in input_paths
    ]:
        workbooks_df = workbooks_df.union(_read_by_alias(spark, skipped_uris))
    return workbooks_df.select(F.xxhash64("file_name").alias("workbook_id"), "*")


def decode_workbooks(
    workbooks: DataFrame,
    sheets: Sequence[str] = YEARLY_SHEETS,
    bytes_per_share: int = BYTES_PER_SPLIT,
) -> DataFrame:
    """Decode each file into one load status row (``status`` set) and its typed lines (``sheet`` set).

    :func:`get_invoice_lines`, :func:`rejected_workbooks` and :func:`build_load_report` all derive from the result,
    so that one pass over the files serves all three.
    """
    schema = StructType.fromDDL(_EXTRACTED_SCHEMA)
    extract = partial(
        xlsx.extract_cells,
        sheets=tuple(sheets),
        headers=tuple(HEADERS.values()),
        schema=to_arrow_schema(schema),
    )
    return _cast_cells(
        _split_and_repartition(workbooks, bytes_per_share).mapInArrow(extract, schema)
    )


def get_invoice_lines(decoded_df: DataFrame) -> DataFrame:
    """Return the invoice lines of all loaded files, with their source workbook and sheet."""
    return decoded_df.where("sheet IS NOT NULL").select(
        "workbook_id", "sheet", *HEADERS
    )


def rejected_workbooks(decoded_df: DataFrame) -> DataFrame:
    """Return the files that failed to load, with the reason and raw content, for quarantine."""
    rejected_df = decoded_df.where(F.col("status") != xlsx.LOADED)
    return rejected_df.select("workbook_id", "file_name", "status", "reason", "content")


def build_load_report(decoded_df: DataFrame) -> DataFrame:
    """Report each file's load status, line count and number of invalid numeric or date cells set to null."""
    return decoded_df.groupBy("workbook_id", "file_name").agg(
        F.max("status").alias("status"),
        F.count("sheet").alias("line_count"),
        F.sum("bad_cells").alias("bad_cells"),
    )


def summarize_sheets(lines: DataFrame) -> DataFrame:
    """Aggregate :func:`get_invoice_lines` by workbook and sheet: line count, sales count and latest invoice time."""
    return lines.groupBy("workbook_id", "sheet").agg(
        F.count("*").alias("line_count"),
        F.count_if(is_sale()).alias("valid_sales_rows"),
        F.max("invoice_ts").alias("last_invoice_ts"),
    )


def _read_by_alias(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read each file through a ViewFs mount named after its index. Works on any file system that Spark can read."""
    mount_table = f"uploads-{uuid.uuid4().hex}"
    links = {
        f"fs.viewfs.mounttable.{mount_table}.link./{i}": uri
        for i, uri in enumerate(uris)
    }
    aliased_df = spark.read.load(
        [f"viewfs://{mount_table}/{i}" for i in range(len(uris))], "binaryFile", **links
    )
    contents_df = aliased_df.selectExpr(
        "bigint(_metadata.file_name) AS number", "content"
    )
    names_df = spark.createDataFrame(
        pa.table({"number": range(len(uris)), "file_name": uris})
    )
    # Use a sort-merge join, since a broadcast join would collect the file contents on the driver.
    joined_df = names_df.join(contents_df.hint("merge"), "number", "left")
    return joined_df.select("file_name", F.coalesce("content", F.lit(b"")))


def _split_and_repartition(workbooks: DataFrame, bytes_per_share: int) -> DataFrame:
    """Repartition the files across all cores, since decoding costs far more than a shuffle.

    Only files larger than ``bytes_per_share`` are divided into splits, which go to different partitions.
    """
    num_partitions = max(
        workbooks.rdd.getNumPartitions(),
        workbooks.sparkSession.sparkContext.defaultParallelism,
    )
    num_splits_expr = f"least(greatest(ceil(length(content) / {bytes_per_share}), 1), {MAX_SPLITS}) AS shares"
    return (
        workbooks.selectExpr("workbook_id", "file_name", "content", num_splits_expr)
        .withColumn("share", F.expr("explode(sequence(0, shares - 1))"))
        .repartitionById(
            num_partitions,
            F.expr(f"int(pmod(hash(workbook_id) + share, {num_partitions}))"),
        )
    )


def _cast_cells(raw_df: DataFrame) -> DataFrame:
    converters = {
        "quantity": _parse_bigint,
        "invoice_ts": _parse_timestamp,
        "price": _parse_price,
        "customer_id": _parse_bigint,
    }
    cells = {name: F.col("cells")[position] for position, name in enumerate(HEADERS)}
    typed_df = raw_df.withColumns(
        {name: converters.get(name, _parse_text)(cell) for name, cell in cells.items()}
    )
    cast_failures = [
        (cells[name].isNotNull() & F.col(name).isNull()).cast("int")
        for name in converters
    ]
    return typed_df.withColumn("bad_cells", sum(cast_failures)).drop(
        "cells", "dates_from_1904"
    )


def _parse_double(cell: Column) -> Column:
    return F.when(cell.kind == xlsx.NUMBER, cell.text).try_cast("double")


def _parse_decimal(cell: Column, data_type: str) -> Column:
    """Cast the cell text directly to a decimal. Extreme exponents are handled first, as they fail even ``try_cast``."""
    magnitude = F.abs(_parse_double(cell))
    return (
        F.when(magnitude == 0, "0")
        .when(magnitude < 1e38, cell.text)
        .try_cast(data_type)
    )


def _parse_integer_string(cell: Column) -> Column:
    """Return an integer in plain notation, or null. Checks the digits, since a double could round off a fraction."""
    sign, integer, fraction, exponent = (
        F.regexp_extract(cell.text, _NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = F.regexp_replace(F.concat(integer, fraction), "(?<!0)0+$", "")
    point_position = F.length(integer) + F.coalesce(
        exponent.try_cast("double"), F.lit(0)
    )
    padded = F.rpad(digits, point_position.cast("int"), "0")
    return (
        F.when(
            ~F.coalesce(F.abs(_parse_double(cell)) < float("inf"), F.lit(False)), None
        )
        .when(cell.text.rlike(r"^-?[1-9][0-9]*\z"), cell.text)
        .when(~cell.text.rlike(_NUMBER_PATTERN), None)
        .when(digits == "", "0")
        .when(
            F.length(digits) <= point_position,
            F.concat(sign, F.regexp_replace(padded, "^0+", "")),
        )
    )


def _parse_bigint(cell: Column) -> Column:
    return _parse_integer_string(cell).try_cast("bigint")


def _parse_text(cell: Column) -> Column:
    return F.coalesce(_parse_integer_string(cell), cell.text)


def _parse_price(cell: Column) -> Column:
    return _parse_decimal(cell, PRICE_TYPE)


def _parse_timestamp(cell: Column) -> Column:
    epoch_offset = F.when(
        F.col("dates_from_1904"), _DAYS_FROM_1899_TO_1904 * _SECONDS_PER_DAY
    ).otherwise(0)
    epoch = F.expr("TIMESTAMP_NTZ '1899-12-30 00:00:00'")
    iso_ts = F.when(cell.kind == xlsx.ISO_DATE, cell.text).try_cast("timestamp_ntz")
    seconds = F.coalesce(
        F.round(_parse_decimal(cell, "decimal(30,22)") * _SECONDS_PER_DAY).cast(
            "bigint"
        )
        + epoch_offset,
        F.round(
            F.when(F.year(iso_ts).between(1, 9999), iso_ts - epoch).cast(
                "decimal(20,6)"
            )
        ).cast("bigint"),
    )
    return epoch + F.when(seconds.between(*_TIMESTAMP_RANGE), seconds).cast(
        "interval second"
    )
