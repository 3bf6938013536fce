"""Entity resolution between removed and added providers, trained on manually reviewed pairs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, regexp_substr, split

from wardledger.functions.text import normalized
from wardledger.models.linear import fit_proportion_model
from wardledger.session import checkpointed

_FEATURES = {
    "same_name": "names_known AND old_name = new_name",
    "name_likeness": "IF(names_known, 1 - name_edits / longer_name, 0)",
    "is_typo": "names_known AND name_edits <= 2",
    "shared_words": "IF(names_known, words_in_both / words_in_either, 0)",
    "same_place": "names_known AND old_place = new_place",
    "name_missing": "NOT names_known",
    "same_parent": "old_parent != '' AND old_parent = new_parent",
    "parent_missing": "old_parent = '' OR new_parent = ''",
    "size_step": "coalesce(IF(size_gap > 0.4, 0.4, size_gap), 0)",
    "size_leap": "coalesce(IF(size_gap > 3, 3, size_gap), 0)",
    "size_missing": "size_gap IS NULL",
}


def _extract_place_name(name_col: str) -> Column:
    """Extract the first long word (usually the town, unlike short words such as "north"), or else the full name."""
    return coalesce(regexp_substr(name_col, lit(r"[^\s,]{7,}")), name_col)


def _build_pair_features(pairs: DataFrame) -> DataFrame:
    text_cols = ("old_name", "new_name", "old_parent", "new_parent")
    comparisons = (
        pairs.withColumns({name: normalized(name) for name in text_cols})
        .withColumns(
            {
                "old_place": _extract_place_name("old_name"),
                "new_place": _extract_place_name("new_name"),
            }
        )
        .withColumns(
            {
                "old_words": split("old_name", "[ ,]+"),
                "new_words": split("new_name", "[ ,]+"),
            }
        )
        .selectExpr(
            "*",
            "old_name != '' AND new_name != '' AS names_known",
            "levenshtein(old_name, new_name) AS name_edits",
            "greatest(length(old_name), length(new_name)) AS longer_name",
            "size(array_intersect(old_words, new_words)) AS words_in_both",
            "size(array_union(old_words, new_words)) AS words_in_either",
            "abs(ln(new_attendances) - ln(old_attendances)) AS size_gap",
        )
    )
    return comparisons.selectExpr(
        "review_id",
        "change_month",
        "same_provider",
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
    )


def predict_match_probabilities(pairs: DataFrame, train_before: date) -> DataFrame:
    """Train on labeled pairs with a change month before ``train_before`` and score all remaining pairs."""
    examples = checkpointed(_build_pair_features(pairs))
    is_training = isnotnull("same_provider") & (col("change_month") < lit(train_before))
    probability = fit_proportion_model(
        examples.filter(is_training), list(_FEATURES), "same_provider", "binomial"
    )
    return (
        examples.filter(~is_training)
        .select("review_id", "same_provider", probability.alias("probability"))
        .withColumn("predicted", F.expr("probability >= 0.5"))
    )
