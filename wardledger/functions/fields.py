"""Column expressions for parsing CSV records into fields.

Spark's CSV reader applies one column order to every file in a scan and cannot distinguish missing fields
from empty ones. Splitting records with these expressions lets a single scan read files with different
headers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    expr,
    lit,
    nvl2,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from wardledger.functions.text import ColumnOrName

# Field values parsed as null, matching the pandas defaults.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_COMMA_AND_FIELD_PATTERN = f',((?:"{_QUOTED_TEXT_PATTERN}"?)?[^,]*+)'
_QUOTED_FIELD_PATTERN = f'(?s)"({_QUOTED_TEXT_PATTERN})"?(.*)'


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into unquoted, untrimmed fields. An unclosed quote extends to the end of the record."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(_COMMA_AND_FIELD_PATTERN), 1
    )
    has_quotes = contains(record, lit('"'))
    return when(has_quotes, transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def get_field_value(
    fields_col: str, index_col: str, default: str | None = None
) -> Column:
    """Return the field at a zero-based index, or ``default`` if the index is null.

    The result is null if the field is a null token or the index is out of bounds.
    """
    field_sql = f"get(`{fields_col}`, `{index_col}`)"
    value = expr(
        f"IF({field_sql} IN ({', '.join(map(repr, NULL_TOKENS))}), NULL, {field_sql})"
    )
    return value if default is None else nvl2(index_col, value, lit(default))
