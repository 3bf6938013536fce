"""DataFrame transformations and column expressions shared by several operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    make_valid_utf8,
    struct,
    translate,
)

from wardledger.operators.groups import first_in_group

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the greatest ``content``.

    Checks for duplicates first to avoid shuffling the content when the ids are already unique.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    return first_in_group(
        df, [id_col], desc_nulls_last(content), struct("*").cast("string")
    )


def get_texts_by_id(docs_df: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, with one row per id."""
    return deduplicate_by_id(
        docs_df.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the DataFrame's existing columns."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
