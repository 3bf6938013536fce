"""Tests for atomic multi-table publishing and the session's scratch space."""

import pytest
from pyspark.errors import PySparkException

from tests.builders import settings
from tests.compare import assert_rows_equal, get_physical_plan
from wardledger import session


def create_numbers_df(spark, *values):
    return session.create_local_dataframe(
        spark, [(value, value % 2) for value in values], "value INT, parity INT"
    )


def test_draft_tables_become_visible_atomically_on_publish(spark, store):
    draft = store.draft()
    draft.replace_all(
        {"left": create_numbers_df(spark, 1), "right": create_numbers_df(spark, 2)}
    )
    assert draft.read("left").count() == 1
    assert store.snapshot().tables == []

    store.publish(draft)
    assert sorted(store.snapshot().tables) == ["left", "right"]


def test_failed_write_publishes_no_partial_data(spark, store):
    draft = store.draft()
    draft.replace("values", create_numbers_df(spark, 1))
    store.publish(draft)
    failing_df = spark.range(100).selectExpr(
        "CAST(10 DIV (99 - id) AS INT) AS value", "0 AS parity"
    )
    with pytest.raises(PySparkException):
        draft.append("values", failing_df)
    store.publish(draft)
    assert_rows_equal(store.read("values"), [(1, 1)])


def test_earlier_snapshots_stay_readable(spark, store):
    draft = store.draft()
    draft.replace("values", create_numbers_df(spark, 1, 2), partition_by="parity")
    store.publish(draft)
    draft.replace_partitions("values", create_numbers_df(spark, 3, 5), "parity")
    draft.append("values", create_numbers_df(spark, 4))
    store.publish(draft)

    assert_rows_equal(store.read("values"), create_numbers_df(spark, 2, 3, 4, 5))
    assert_rows_equal(store.snapshot(1).read("values"), create_numbers_df(spark, 1, 2))
    with pytest.raises(LookupError, match="no version 3"):
        store.snapshot(3)
    with pytest.raises(LookupError, match="no table other"):
        store.read("other")


def test_second_concurrent_writer_is_rejected(spark, store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.replace("values", create_numbers_df(spark, 1))
    second_draft.replace("values", create_numbers_df(spark, 2))
    store.publish(first_draft)
    with pytest.raises(FileExistsError):
        store.publish(second_draft)
    assert_rows_equal(store.read("values"), [(1, 1)])


def test_publishing_unchanged_draft_is_noop(store):
    for _ in range(2):
        draft = store.draft()
        draft.create("values", "value INT")
        store.publish(draft)
    assert store.snapshot().version == 1


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in session.new_scratch_path(
        spark, "trial"
    )


def test_materializing_to_parquet_resets_inflated_size_estimate(spark):
    df = spark.range(1000)
    joined_df = df.join(df, "id").join(df, "id")
    assert "GiB" in get_physical_plan(joined_df, "cost")
    assert "GiB" not in get_physical_plan(
        session.materialize_to_parquet(joined_df), "cost"
    )


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(spark)


@pytest.mark.parametrize(
    ("limit_bytes", "is_broadcast"), [(100, False), (100_000, True)]
)
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, limit_bytes, is_broadcast
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(2000).join(
            session.broadcast_if_small(spark.range(1000), limit_bytes), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 1000
