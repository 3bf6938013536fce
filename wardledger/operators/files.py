"""File ordering and manifests. Every window in this module runs over one row per file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, row_number

from wardledger.functions.months import file_month, file_stem, month_gap
from wardledger.session import broadcast_if_small
from wardledger.sources.csv_files import CSV_SUFFIX


def number_files(df: DataFrame) -> DataFrame:
    """Return each distinct ``file_name`` with its ``file_no``, ``previous_file`` and ``next_file`` in name order."""
    name_window = Window.orderBy("file_name")
    numbered = (
        df.select("file_name")
        .distinct()
        .coalesce(1)
        .select(
            "file_name",
            row_number().over(name_window).alias("file_no"),
            lag("file_name").over(name_window).alias("previous_file"),
            lead("file_name").over(name_window).alias("next_file"),
        )
    )
    return broadcast_if_small(numbered)


def build_manifest(listing: DataFrame) -> DataFrame:
    """List each folder's CSV files in load order, with the months skipped before each and a late-arrival flag.

    A file is late if it was delivered after a file that follows it in load order.
    """
    load_order_window = Window.partitionBy("folder").orderBy("file_name")
    preceding_window = load_order_window.rowsBetween(Window.unboundedPreceding, -1)
    reverse_window = Window.partitionBy("folder").orderBy(desc("file_name"))
    previous_month = F.max("month_start").over(preceding_window)
    return (
        listing.filter(col("file_name").endswith(CSV_SUFFIX))
        .withColumn("month_start", file_month("file_name"))
        .select(
            "folder",
            "file_name",
            row_number().over(load_order_window).alias("file_no"),
            lag("file_name").over(load_order_window).alias("previous_file"),
            file_stem("file_name").alias("claimed_month"),
            "month_start",
            (month_gap(previous_month, "month_start") - 1).alias("months_skipped"),
            (F.min("delivered_at").over(reverse_window) < col("delivered_at")).alias(
                "is_late"
            ),
        )
    )


def with_delivery_time(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Add each file's earliest ``delivered_at`` from the folder listing, or null if it is not listed."""
    first_deliveries = listing.groupBy("file_name").agg(
        F.min("delivered_at").alias("delivered_at")
    )
    return files.join(first_deliveries, "file_name", "left")
