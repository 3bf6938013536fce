"""Column expressions for normalizing and comparing strings.

The warehouse compares *case-folded* text, as a case-insensitive database would. The audit compares
*normalized* text, which also ignores leading whitespace and treats null as an empty string.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    equal_null,
    expr,
    lit,
    lower,
    rtrim,
    when,
)

ColumnOrName = Column | str
Comparison = Callable[[ColumnOrName], Column]

# Every character that str.strip removes; the ideographic space (U+3000) has the highest code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def exact(text: ColumnOrName) -> Column:
    """Return the text unchanged, for exact comparison."""
    return col(text) if isinstance(text, str) else text


def folded(text: ColumnOrName) -> Column:
    """Lowercase the text and trim trailing spaces, preserving nulls."""
    return lower(rtrim(text))


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip Unicode whitespace from both ends; ``trim`` alone would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalized(text: ColumnOrName) -> Column:
    """Strip and lowercase the text, replacing null with an empty string. Internal whitespace is preserved."""
    return coalesce(lower(strip_whitespace(text)), lit(""))


def text_differs(
    left: ColumnOrName, right: ColumnOrName, normalize: Comparison
) -> Column:
    """Return whether two strings differ after ``normalize``; never null. Identical strings skip normalization."""
    return ~(equal_null(left, right) | equal_null(normalize(left), normalize(right)))


def too_long(max_lengths: Mapping[str, int]) -> Column:
    """Return whether any of the given columns exceeds its maximum length in characters; never null."""
    predicate = " OR ".join(
        f"length(`{name}`) > {max_length}" for name, max_length in max_lengths.items()
    )
    return expr(f"coalesce({predicate or 'false'}, false)")


def first_match(
    cases: Mapping[str, Column | str], default: str | None = None
) -> Column:
    """Return the label of the first matching case, or ``default``. Each case is a Column or a SQL predicate."""
    label = None
    for name, case in cases.items():
        condition = expr(case) if isinstance(case, str) else case
        label = when(condition, name) if label is None else label.when(condition, name)
    return label.otherwise(default)
