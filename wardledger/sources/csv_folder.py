"""Read a folder of CSV files as lines of text (see ``csv_files``).

A large file may be delivered as a directory of the same name containing part files (``part-00000``,
``part-00001`` and so on), with the header in the first part only.
"""

import logging
import re
from collections.abc import Collection
from contextlib import closing
from functools import cached_property, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    call_function,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_count,
    replace,
    shiftleft,
    split_part,
    struct,
    substring_index,
    url_decode,
    when,
)

from wardledger.operators.groups import with_group_position
from wardledger.session import (
    broadcast_if_small,
    create_local_dataframe,
    new_scratch_path,
    materialize_to_parquet,
)
from wardledger.sources.csv_files import BYTE_ORDER_MARK, CSV_SUFFIX, parse_headers
from wardledger.sources.filesystem import FileEntry, Folder

log = logging.getLogger(__name__)

# monotonically_increasing_id stores the row index within a partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1
_PART_NUMBER_PATTERN = r"^part-([0-9]+)"
# Each part file may be up to 2**44 bytes.
_PART_SHIFT_BITS = 44

_SPLIT_KEY = ["file_name", "split_id"]


def list_csv_files(folder: Folder) -> list[FileEntry]:
    """List the folder's CSV files in load order, including hidden files."""
    return [
        entry
        for entry in folder.entries(with_hidden=True)
        if entry.name.endswith(CSV_SUFFIX)
    ]


class CsvFolder:
    """Reader for the named CSV files in a folder, or all of them by default.

    Each line is one record. With ``multiline``, quoted fields may contain line breaks, and any field containing a
    quote must itself be quoted. Files that cannot be opened are skipped and listed in ``unreadable``.

    Raises FileNotFoundError if a named file is missing, or if no names are given and the folder has no CSV files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        names: Collection[str] | None = None,
        multiline: bool = False,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._multiline = multiline
        if names is not None:
            entries = [
                entry
                for entry in self._folder.entries(with_hidden=True)
                if entry.name in names
            ]
            if missing := set(names) - {entry.name for entry in entries}:
                raise FileNotFoundError(f"{path} lacks {', '.join(sorted(missing))}")
        elif not (entries := list_csv_files(self._folder)):
            raise FileNotFoundError(f"{path} holds no {CSV_SUFFIX} file")

        self._entries = {
            entry.name: entry for entry in entries if entry.name.endswith(CSV_SUFFIX)
        }
        self._paths: dict[str, str] = {}
        self._first_lines: dict[str, bytes | None] = {}
        self.modified = {name: entry.modified for name, entry in self._entries.items()}
        self.unreadable: list[str] = []
        for entry in self._entries.values():
            try:
                self._open(entry)
            except (Py4JJavaError, PySparkException, ValueError) as error:
                log.warning("%s cannot be read: %s", entry.name, str(error)[:300])
                self.unreadable.append(entry.name)

    @cached_property
    def headers(self) -> DataFrame:
        """One row per readable file in the ``read_headers`` format, parsed from only the start of each file."""
        first_lines = self._header_lines(self._paths)
        if self._multiline:
            first_lines = first_lines.drop("line").join(
                self.numbered_lines.filter("line_id = 0"), "file_name", "left"
            )
        return broadcast_if_small(
            parse_headers(first_lines.withColumn("header_id", lit(0)))
        )

    @cached_property
    def numbered_lines(self) -> DataFrame:
        """All lines, with ``line_id`` 0 for each file's header and data rows numbered from 1.

        The files are scanned once and materialized, because Spark reassigns files to tasks in every job.
        """
        if self._multiline:
            return materialize_to_parquet(
                _assemble_multiline_records(
                    materialize_to_parquet(self._scan(self._paths, keep_breaks=True))
                )
            )
        return _assign_line_ids(materialize_to_parquet(self._scan(self._paths)))

    def weighted_lines(self, names: Collection[str] | None = None) -> DataFrame:
        """Return unordered lines from the named files (default: all), with a ``weight`` to sum for row counts.

        Each header appears twice, with weights 1 and -1, so it cancels out while an identical data row still counts.
        """
        names = [name for name in self._paths if names is None or name in names]
        if self._multiline:
            return self.body_lines(names).withColumn("weight", lit(1))
        lines = self._scan(names).selectExpr("file_name", "line", "1 AS weight")
        headers = self._header_lines(names).dropna().withColumn("weight", lit(-1))
        return lines.unionByName(headers).withColumn("line_id", lit(1))

    def body_lines(self, names: Collection[str]) -> DataFrame:
        """Return unordered data lines, scanning only the named files. Assumes no data row equals a header."""
        if self._multiline:
            return self.numbered_lines.filter(col("file_name").isin(list(names)))
        is_header = (
            col("line")
            .cast("binary")
            .isin([*filter(None, {self._first_lines[name] for name in names})])
        )
        return (
            self._scan(names)
            .filter(~is_header)
            .selectExpr("file_name", "line", "1 AS line_id")
        )

    def _open(self, entry: FileEntry) -> None:
        """Read the file's header, first copying the file to a safe name if Spark would skip or misread its name."""
        folder, name = self._folder, entry.name
        if _needs_safe_name(entry):
            folder, name = (
                Folder(self._spark, new_scratch_path(self._spark, "renamed")),
                f"file{CSV_SUFFIX}",
            )
            self._folder.copy(entry.name, folder, name)
        part_paths = [name]
        if entry.is_folder:
            parts = sorted(folder.entries(name), key=_parse_part_number)
            part_paths = [f"{name}/{part.name}" for part in parts]
            self.modified[entry.name] = max(
                (part.modified for part in parts), default=entry.modified
            )
        self._first_lines[entry.name] = next(
            filter(None, (_read_first_line(folder, path) for path in part_paths)), None
        )
        self._paths[entry.name] = f"{folder.path}/{name}"

    def _header_lines(self, names: Collection[str]) -> DataFrame:
        rows = [(name, self._first_lines[name]) for name in names]
        lines = create_local_dataframe(
            self._spark, rows, "file_name STRING, line BINARY"
        )
        return lines.withColumn("line", col("line").cast("string")).coalesce(1)

    def _scan(self, names: Collection[str], keep_breaks: bool = False) -> DataFrame:
        """Scan the named files. ``split_id`` identifies each input split; line IDs are consecutive within a split."""
        path_groups: dict[tuple[bool, str | None], list[str]] = {}
        for entry in map(self._entries.get, names):
            original_name = entry.name if _needs_safe_name(entry) else None
            path_groups.setdefault((entry.is_folder, original_name), []).append(
                self._paths[entry.name]
            )
        scans = [
            _scan_paths(self._spark, paths, *scan_args, keep_breaks)
            for scan_args, paths in path_groups.items()
        ]
        if not scans:
            return create_local_dataframe(
                self._spark,
                [],
                "file_name STRING, line STRING, split_id LONG, line_id LONG",
            )
        return reduce(DataFrame.unionByName, scans)


def _needs_safe_name(entry: FileEntry) -> bool:
    return entry.is_hidden or ":" in entry.name


def _parse_part_number(piece: FileEntry) -> int:
    if piece.is_folder or not (match := re.match(_PART_NUMBER_PATTERN, piece.name)):
        raise ValueError(f"{piece.name} is not a numbered piece")
    return int(match[1])


def _read_first_line(folder: Folder, name: str) -> bytes | None:
    """Return the first non-empty line, exactly as a scan would return it."""
    with closing(folder.lines(name)) as lines:
        for index, line in enumerate(lines):
            if text := (
                line if index else line.removeprefix(BYTE_ORDER_MARK.encode())
            ).rstrip(b"\r"):
                return text
    return None


def _url_decode(name: Column) -> Column:
    """Percent-decode a file name from scan metadata. Most names have no escapes and skip the slow decoder."""
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name.contains("%"), decoded).otherwise(name)


def _strip_cr_and_drop_empty_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line", expr(r"trim(TRAILING '\r' FROM line)")).filter(
        "line != ''"
    )


def _scan_paths(
    spark: SparkSession,
    paths: list[str],
    is_multipart: bool,
    original_name: str | None,
    keep_breaks: bool,
) -> DataFrame:
    split_id = col("_metadata.file_block_start")
    encoded_name = col("_metadata.file_name")
    if is_multipart:
        part_number = substring_index(
            split_part(encoded_name, lit("-"), lit(2)), ".", 1
        )
        split_id += shiftleft(part_number.cast("long"), _PART_SHIFT_BITS)
        encoded_name = substring_index(
            substring_index("_metadata.file_path", "/", -2), "/", 1
        )

    escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
    lines = spark.read.text(escaped_paths, lineSep="\n").select(
        (lit(original_name) if original_name else _url_decode(encoded_name)).alias(
            "file_name"
        ),
        col("value").alias("line"),
        split_id.alias("split_id"),
    )
    # A task reads fewer lines than a split has bytes, so one split's IDs stay below those of the next.
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return (lines if keep_breaks else _strip_cr_and_drop_empty_lines(lines)).withColumn(
        "line_id", col("split_id") + row_index
    )


def _assign_line_ids(lines: DataFrame) -> DataFrame:
    """Number each file's lines from 0. Only per-split counts are shuffled, not the lines."""
    split_stats = lines.groupBy(_SPLIT_KEY).agg(
        count("*").alias("size"), F.max("line_id").alias("last_id")
    )
    last_line_index = (
        F.sum("size").over(Window.partitionBy("file_name").orderBy("split_id")) - 1
    )
    offsets = split_stats.select(
        *_SPLIT_KEY, (last_line_index - col("last_id")).alias("shift")
    )
    return lines.join(broadcast_if_small(offsets), _SPLIT_KEY).selectExpr(
        "line_id + shift AS line_id", "file_name", "line"
    )


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate lines into records. A line starts a record if an even number of quotes precedes it in its file."""
    with_quote_counts = lines.withColumn("quotes", regexp_count("line", lit('"')))
    record_start = when(
        (col("so_far") - col("quotes")) % 2 == 0, struct("split_id", "line_id")
    )
    with_record_starts = (
        _with_running_aggregate(with_quote_counts, "sum", "quotes")
        .withColumn("opening", record_start)
        .drop("so_far")
    )
    records = (
        _with_running_aggregate(
            materialize_to_parquet(with_record_starts), "max", "opening"
        )
        .groupBy("file_name", "so_far")
        .agg(
            expr(
                r"array_join(sort_array(collect_list(struct(split_id, line_id, line))).line, '\n') AS line"
            )
        )
    )
    numbered = with_group_position(
        _strip_cr_and_drop_empty_lines(records),
        ["file_name"],
        col("so_far.split_id"),
        "so_far.line_id",
    )
    return numbered.selectExpr("place - 1 AS line_id", "file_name", "line")


def _with_running_aggregate(
    lines: DataFrame, agg_name: str, value_col: str
) -> DataFrame:
    """Add ``so_far``, the running ``sum`` or ``max`` of a column within each file, computed per split."""
    agg_expr = call_function(agg_name, col(value_col))
    preceding_splits = (
        Window.partitionBy("file_name")
        .orderBy("split_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        lines.groupBy(_SPLIT_KEY)
        .agg(agg_expr.alias(value_col))
        .withColumn(value_col, agg_expr.over(preceding_splits))
    )
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy(asc_nulls_first("line_id"))
    with_running_agg = lines.unionByName(
        seed_rows, allowMissingColumns=True
    ).withColumn("so_far", agg_expr.over(split_window))
    return with_running_agg.filter("line_id IS NOT NULL")
