"""Parse lines from CSV files whose headers vary between files.

A ``lines`` DataFrame has ``line_id``, ``file_name`` and ``line`` columns, with ``line_id`` increasing in file order.
Each file's header determines its field-to-column mapping, so any number of layouts can be read in one scan without a
shuffle. All values remain strings.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    min_by,
    nullifzero,
    regexp_replace,
    size,
    transform,
    when,
)

from wardledger.functions.fields import get_field_value, split_fields
from wardledger.schema import FILE_HEADERS
from wardledger.session import broadcast_if_small

CSV_SUFFIX = ".csv"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_headers(lines: DataFrame) -> DataFrame:
    """Return one row per CSV file with ``file_name``, ``header_id`` and ``header``, an array of column names.

    The header is the first non-empty line. A file without one gets an empty array.
    """
    line_id = when(col("line") != "", col("line_id"))
    first_lines = (
        lines.filter(col("file_name").endswith(CSV_SUFFIX))
        .groupBy("file_name")
        .agg(F.min(line_id).alias("header_id"), min_by("line", line_id).alias("line"))
    )
    return broadcast_if_small(parse_headers(first_lines))


def parse_headers(first_lines: DataFrame) -> DataFrame:
    """Parse each file's first ``line``, which may be null, into a ``header`` array."""
    header = split_fields(regexp_replace("line", rf"\A{BYTE_ORDER_MARK}", ""))
    return first_lines.select(
        "file_name", "header_id", coalesce(header, array()).alias("header")
    )


def find_header_position(predicate: Callable[[Column], Column]) -> Column:
    """Return the 1-based position of the first header name matching ``predicate``, or null if none matches."""
    return nullifzero(array_position(transform("header", predicate), True)).cast("int")


def parse_rows(
    lines: DataFrame,
    headers: DataFrame,
    positions: Mapping[str, Column],
    absent: str | None = None,
) -> DataFrame:
    """Parse the data rows of the files in ``headers``, with one column for each entry in ``positions``.

    ``positions`` maps each column name to its 1-based field position, as an expression over ``headers``. Columns
    missing from a file default to ``absent``. ``line_id`` becomes ``row_id``, and ``has_surplus`` flags rows
    with more fields than their header.
    """
    layouts = headers.select(
        "file_name",
        "header_id",
        size("header").alias("width"),
        *(
            (position - 1).alias(f"{name}_index")
            for name, position in positions.items()
        ),
    )
    records = lines.filter("line != ''").withColumn("fields", split_fields("line"))
    return (
        records.join(layouts, "file_name")
        .filter("line_id > header_id")
        .select(
            col("line_id").alias("row_id"),
            *(name for name in lines.columns if name not in ("line_id", "line")),
            *(
                get_field_value("fields", f"{name}_index", absent).alias(name)
                for name in positions
            ),
            expr("size(fields) > width").alias("has_surplus"),
        )
    )


def file_rows(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse the rows of monthly files, matching each file column by its exact header name."""
    positions = {
        name: nullifzero(array_position("header", header_name)).cast("int")
        for name, header_name in FILE_HEADERS.items()
    }
    return parse_rows(lines, headers, positions)
