"""Allow or block URLs by rule, falling back to the host's link graph reputation when no rule matches.

The rules also seed trust propagation: a host's initial trust is the fraction of its pages that they allow, and its
initial distrust is the fraction that they block. Implemented entirely with native Spark expressions.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    inline,
    length,
    lit,
    size,
    split,
    struct,
    substring_index,
    when,
)

from wardledger.llm.frames import ascii_lower
from wardledger.llm.link_graph import (
    extract_host_links,
    propagate_trust,
    url_host,
    url_path,
)
from wardledger.session import broadcast_if_small, materialize_to_parquet


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def create_rules_df(spark: SparkSession, rules: Sequence[UrlRule]) -> DataFrame:
    """Create a DataFrame from a few rules. For a large blocklist, read a file with the same three columns instead."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(
            rules_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame | None = None,
    min_distrust: float = 0.1,
    distrust_ratio: float = 3.0,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` per row of ``pages``.

    The longest matching rule applies, and block rules take precedence in a tie. If no rule matches, a host is blocked
    when its distrust is at least ``min_distrust`` and exceeds ``distrust_ratio`` times its trust. Both scores are
    relative to a uniform distribution over the pages' hosts, so the thresholds are independent of dataset size.
    ``links`` defaults to the links extracted from ``html``.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed like any host unreachable from the
    seeds. Duplicate rows and rows with a null id are classified like any other. Rules with a null field are ignored.
    """
    urls = pages.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    matching_rules = F.filter(
        "rules", lambda rule: col("path").startswith(rule["path"])
    )
    rule_verdicts = materialize_to_parquet(
        urls.join(
            broadcast_if_small(_match_rules_to_hosts(urls, rules)), "host", "left"
        )
        .withColumn("best", array_max(matching_rules))
        .select(
            "page_id",
            "host",
            "path",
            concat("best.host", "best.path").alias("rule"),
            "best.verdict",
        )
    )

    def page_fraction(verdict: str) -> Column:
        return count_if(col("verdict") == verdict) / F.count("*")

    pages_by_host = rule_verdicts.filter("host != ''").groupBy("host")
    seeds = materialize_to_parquet(
        pages_by_host.agg(
            page_fraction("allow").alias("trust"),
            page_fraction("block").alias("distrust"),
        )
    )
    host_scores = propagate_trust(
        extract_host_links(pages) if links is None else links, seeds, damping, tolerance
    )
    host_count = seeds.count()

    is_distrusted = (col("distrust") >= min_distrust) & (
        col("distrust") > distrust_ratio * col("trust")
    )
    return (
        rule_verdicts.join(broadcast_if_small(host_scores), "host", "left")
        .withColumns(
            {
                score: coalesce(score, lit(0.0)) * host_count
                for score in ("trust", "distrust")
            }
        )
        .withColumn(
            "verdict",
            coalesce("verdict", when(is_distrusted, "block").otherwise("allow")),
        )
        .select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
    )


def _match_rules_to_hosts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains as structs, where the greatest takes precedence."""
    rules = (
        rules.select("verdict", ascii_lower(col("host")).alias("host"), "path")
        .dropna()
        .distinct()
    )
    rule = struct(
        length(concat("host", "path")).alias("length"), "verdict", "host", "path"
    )
    max_labels = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -count - 1) for count in range(max_labels))
        )
    )
    return (
        urls.select("host")
        .distinct()
        .withColumn("domain", explode(domains))
        .join(
            broadcast_if_small(
                rules.select(col("host").alias("domain"), rule.alias("rule"))
            ),
            "domain",
        )
        .groupBy("host")
        .agg(collect_list("rule").alias("rules"))
    )
