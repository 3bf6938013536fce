"""Detect header drift from the staging schema and resolve the columns that the audit needs."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, lower, regexp_replace

from wardledger.functions.text import first_match, normalized
from wardledger.schema import FILE_HEADERS
from wardledger.sources.csv_files import parse_rows, find_header_position

log = logging.getLogger(__name__)

# Known header aliases for the three columns that the audit needs.
HEADER_ALIASES = {
    "org_code": ("org code", "orgcode", "org_code", "org-code"),
    "org_name": ("org name", "orgname", "org_name", "org-name"),
    "parent_org": (
        "parent name",
        "parent org",
        "parentorg",
        "parent_org",
        "parent org name",
        "parentorgname",
    ),
}

_PUNCTUATION = "[^a-z0-9]"


def detect_header_drift(headers: DataFrame) -> DataFrame:
    """Return one row per file and header name that is missing, unknown or not in its expected position."""
    names = headers.withColumn("expected", lit(list(FILE_HEADERS.values()))).selectExpr(
        "*", "explode(array_union(expected, header)) AS header_name"
    )
    positions = names.selectExpr(
        "file_name",
        "header_name",
        "CAST(nullifzero(array_position(expected, header_name)) AS INT) AS expected_no",
        "CAST(nullifzero(array_position(header, header_name)) AS INT) AS actual_no",
    )
    drift = first_match(
        {"missing": "actual_no IS NULL", "unknown": "expected_no IS NULL"}, "moved"
    )
    return positions.filter("expected_no IS DISTINCT FROM actual_no").withColumn(
        "drift", drift
    )


def _alias_position(aliases: Sequence[str]) -> Column:
    """Return the position of the header matching an alias, falling back to a match that ignores punctuation."""
    stripped_aliases = sorted({re.sub(_PUNCTUATION, "", alias) for alias in aliases})
    return coalesce(
        find_header_position(lambda name: normalized(name).isin(*aliases)),
        find_header_position(
            lambda name: regexp_replace(lower(name), _PUNCTUATION, "").isin(
                stripped_aliases
            )
        ),
    )


def locate_audit_columns(headers: DataFrame) -> DataFrame:
    """Add each audit column's position as ``<column>_no``, and flag files with a code column as ``accepted``."""
    positions = {
        f"{column}_no": _alias_position(aliases)
        for column, aliases in HEADER_ALIASES.items()
    }
    return headers.withColumns(positions).withColumn(
        "accepted", isnotnull("org_code_no")
    )


def get_resolved_headers(header_positions: DataFrame) -> DataFrame:
    """Return each file's matched code, name and parent headers in their original spelling."""
    return header_positions.selectExpr(
        "file_name",
        "element_at(header, org_code_no) AS code_header",
        "element_at(header, org_name_no) AS name_header",
        "element_at(header, parent_org_no) AS parent_header",
        "accepted",
    )


def filter_auditable_files(headers: DataFrame) -> DataFrame:
    """Return headers and audit column positions for files with a code column. Skip other files with a warning."""
    header_positions = locate_audit_columns(headers)
    for skipped in sorted(
        header_positions.filter("NOT accepted").select("file_name").collect()
    ):
        log.warning(
            "%s has no code column and is left out of the audit", skipped.file_name
        )
    return header_positions.filter("accepted")


def conform_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse code, name and parent from every row of the auditable files. Missing columns become empty strings."""
    positions = {column: col(f"{column}_no") for column in HEADER_ALIASES}
    return parse_rows(lines, files, positions, absent="").drop("has_surplus")
