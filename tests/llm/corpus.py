"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardledger.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id LONG, text STRING"

# Column names that the operators use internally.
CLASHING_NAMES = "size count copies kept score spans start end offset cell draw home fingerprint rank host ids".split()


def random_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioubcdfglmnprst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def random_text(num_words: int, seed: int) -> str:
    return " ".join(random_words(num_words, seed))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` random word substitutions."""
    rng, words = random.Random(seed), text.split(" ")
    for replacement in random_words(num_edits, seed + 10**6):
        words[rng.randrange(len(words))] = replacement
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CLASHING_NAMES})


def create_documents_df(
    spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    return with_clashing_columns(create_local_dataframe(spark, rows, schema))


def uses_python_udf(plan: str) -> bool:
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
