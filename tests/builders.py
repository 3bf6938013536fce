"""Builders for small test inputs. All providers, codes and figures are synthetic."""

import csv
import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardledger import schema
from wardledger.schema import FILE_HEADERS, OPEN_END_DATE, PROVIDER_COLUMNS
from wardledger.session import create_local_dataframe

# A provider is (code, parent, name), optionally followed by a dict of additional column values.
Provider = Sequence

SPAN_COLUMNS = (
    *PROVIDER_COLUMNS,
    "valid_from",
    "valid_to",
    "is_current",
    "reason_status",
    "last_seen_month",
)
LOAD_TIMESTAMP = datetime(2020, 1, 1, 12)

# January to June 2025. Each cell is name/parent; a dash means absent, and "Holly/" has a null parent.
_HALF_YEAR_GRID = """
    A01  Ash/N      Ash/N      Ash/N      Ash/N      Ash/N      Ash/N
    B01  Birch/N    Birch/N    Beech/N    Beech/N    Beech/S    Beech/S
    C01  Cedar/N    -          Cedar/N    Cedar/N    Cedar/N    Cedar/N
    D01  Dale/S     -          -          Dale/S     Dale/S     Dale/S
    E01  Elm/S      Elm/S      -          -          -          -
    E02  -          -          Elm/S      Elm/S      Elm/S      Elm/S
    F01  Fir/N      Fir/N      Fir/N      -          -          -
    F02  Fir/N      Fir/N      Fir/N      -          -          -
    F03  -          -          -          Fir/N      Fir/N      Fir/N
    G01  Glen/N     Glen/N     -          Grove/S    Grove/S    Grove/S
    H01  Holly/     Holly/     Holly/N    Holly/N    Holly/N    Holly/N
    J01  Juniper/S  JUNIPER/S  JUNIPER/S  JUNIPER/S  JUNIPER/S  -
    K01  -          -          -          -          Kelp/N     Kelp/N
"""


def month(number: int) -> date:
    """Return the first day of the given month, where month 1 is January 2025."""
    year_offset, month_index = divmod(number - 1, 12)
    return date(2025 + year_offset, month_index + 1, 1)


def label(number: int) -> str:
    return f"{month(number):%Y-%m}"


def file_name(number: int) -> str:
    return f"{label(number)}.csv"


def format_period(number: int) -> str:
    return f"EDRet-{month(number):%B-%Y}".upper()


def span(
    code, parent, name, opened: int, closed: int | None, reason: str, last_seen: int
) -> tuple:
    """Build the ``SPAN_COLUMNS`` values for a provider version, with dates given as month numbers."""
    valid_to = OPEN_END_DATE if closed is None else month(closed)
    return (
        code,
        parent,
        name,
        month(opened),
        valid_to,
        closed is None,
        reason,
        month(last_seen),
    )


def _parse_half_year_grid() -> dict[int, list[Provider]]:
    providers_by_month = {number: [] for number in range(1, 7)}
    for code, *cells in map(str.split, _HALF_YEAR_GRID.strip().splitlines()):
        for number, cell in enumerate(cells, 1):
            if cell != "-":
                name, parent = cell.split("/")
                providers_by_month[number].append((code, parent or None, name))
    return providers_by_month


HALF_YEAR = _parse_half_year_grid()

# Expected provider dimension after the June load, computed by hand.
HALF_YEAR_HISTORY = [
    span("A01", "N", "Ash", 1, None, "New provider", 6),
    span("B01", "N", "Birch", 1, 3, "New provider", 2),
    span("B01", "N", "Beech", 3, 5, "Attribute change", 4),
    span("B01", "S", "Beech", 5, None, "Attribute change", 6),
    span("C01", "N", "Cedar", 1, None, "New provider", 6),
    span("D01", "S", "Dale", 1, 3, "New provider", 1),
    span("D01", "S", "Dale", 4, None, "Reappeared", 6),
    span("E01", "S", "Elm", 1, 4, "New provider", 2),
    span("E02", "S", "Elm", 3, None, "New provider", 6),
    span("F01", "N", "Fir", 1, 5, "New provider", 3),
    span("F02", "N", "Fir", 1, 5, "New provider", 3),
    span("F03", "N", "Fir", 4, None, "New provider", 6),
    span("G01", "N", "Glen", 1, 4, "New provider", 2),
    span("G01", "S", "Grove", 4, None, "Attribute change", 6),
    span("H01", None, "Holly", 1, 3, "New provider", 2),
    span("H01", "N", "Holly", 3, None, "Attribute change", 6),
    span("J01", "S", "Juniper", 1, None, "New provider", 5),
    span("K01", "N", "Kelp", 5, None, "New provider", 6),
]


def select_half_year_months(*month_numbers: int) -> dict[int, list[Provider]]:
    return {number: HALF_YEAR[number] for number in month_numbers}


def table(
    spark: SparkSession, table_schema: StructType, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from records, filling missing columns with null."""
    return create_local_dataframe(
        spark,
        [[record.get(name) for name in table_schema.names] for record in records],
        table_schema,
    )


def _build_record(number: int, provider: Provider) -> dict:
    code, parent, name, *overrides = provider
    return {
        "period": format_period(number),
        "org_code": code,
        "parent_org": parent,
        "org_name": name,
    } | dict(*overrides)


def build_monthly_rows(
    spark: SparkSession, providers_by_month: Mapping[int, Iterable[Provider]]
) -> DataFrame:
    """Build the rows of one source file per month, each ending in a totals row."""
    records = [
        record | {"file_name": file_name(number)}
        for number, providers in providers_by_month.items()
        for record in [
            *(_build_record(number, provider) for provider in providers),
            {"period": "TOTAL", "org_code": "ALL"},
        ]
    ]
    return table(
        spark,
        schema.FILE_ROWS,
        (record | {"row_id": row_id} for row_id, record in enumerate(records)),
    )


def staged_rows(
    spark: SparkSession, number: int, providers: Iterable[Provider]
) -> DataFrame:
    records = (
        {"report_month": label(number)} | _build_record(number, provider)
        for provider in providers
    )
    return table(spark, schema.STAGING, records)


def build_batch_rows(
    spark: SparkSession, batches: Iterable[tuple[int, Iterable[Provider]]]
) -> DataFrame:
    """Build staged batches from (month number, providers) pairs, with batch IDs starting at 1."""
    records = (
        {"batch_id": batch_id, "report_month": label(number)}
        | _build_record(number, provider)
        for batch_id, (number, providers) in enumerate(batches, 1)
        for provider in providers
    )
    return table(spark, schema.STAGED_BATCHES, records)


def build_provider_dimension(spark: SparkSession, spans: Iterable[tuple]) -> DataFrame:
    """Build a provider dimension with surrogate keys starting at 1."""
    records = (
        dict(
            zip(SPAN_COLUMNS, values, strict=True),
            provider_key=key,
            load_timestamp=LOAD_TIMESTAMP,
        )
        for key, values in enumerate(spans, 1)
    )
    return table(spark, schema.DIM_PROVIDER, records)


def to_csv_text(rows: Iterable[Sequence]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    return buffer.getvalue()


def write_monthly_files(
    output_dir: Path, providers_by_month: Mapping[int, Iterable[Provider]]
) -> str:
    """Write one well-formed CSV file per month and return the output directory path."""
    for number, providers in providers_by_month.items():
        records = [
            *(_build_record(number, provider) for provider in providers),
            {"period": "TOTAL", "org_code": "ALL"},
        ]
        rows = [
            FILE_HEADERS.values(),
            *([record.get(name) for name in FILE_HEADERS] for record in records),
        ]
        (output_dir / file_name(number)).write_text(to_csv_text(rows), encoding="utf-8")
    return str(output_dir)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
