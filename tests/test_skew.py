"""Tests that salted joins and blockwise windows match standard joins and windows on skewed keys."""

from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql.functions import col, spark_partition_id

from tests.compare import collect_by_key
from tests.samples import create_df
from watchmill.operators import skew
from watchmill.operators.frames import count_by_keys

KEYS = (
    ["hot"] * 1000
    + [None] * 1000
    + ["warm"] * 60
    + [f"key{n % 400}" for n in range(940)]
)
KEY_COUNTS = Counter(key for key in KEYS if key)


def join_key_counts(spark, **options):
    df = create_df(spark, "id int, key string", enumerate(KEYS))
    counts_df = count_by_keys(df, "key")
    return skew.salted_join_summary(
        df, counts_df, ["key"], spread_by=["id"], rows_per_slice=25, **options
    )


def test_hot_and_null_keys_are_split_across_partitions(cluster):
    rows = join_key_counts(cluster).withColumn("task", spark_partition_id()).collect()
    assert sorted((row.id, row.row_count) for row in rows) == list(
        enumerate(map(KEY_COUNTS.get, KEYS))
    )
    assert max(Counter(row.task for row in rows).values()) < KEY_COUNTS["hot"] / 2


def test_hot_keys_beyond_broadcast_limit_are_still_joined(cluster, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    actual = collect_by_key(join_key_counts(cluster), "id", "row_count")
    assert actual == dict(enumerate(map(KEY_COUNTS.get, KEYS)))


def test_preserves_all_rows_but_joins_only_needed_and_hot_keys(cluster):
    actual = collect_by_key(
        join_key_counts(cluster, needed=col("key") == "key7"), "id", "row_count"
    )
    expected_counts = {key: KEY_COUNTS[key] for key in ("key7", "warm", "hot")}
    assert actual == dict(enumerate(map(expected_counts.get, KEYS)))


def test_group_row_numbers_are_continuous_across_blocks(cluster):
    rng = Random(1)
    rows = [
        (key, index, rng.choice([None, rng.randrange(index + 1)]))
        for index, key in enumerate(KEYS)
        if key
    ]
    expected = {}
    preceding_values = {key: [] for key in KEY_COUNTS}
    for key, index, value in rows:
        non_null_values = [x for x in preceding_values[key] if x is not None]
        expected[index] = len(preceding_values[key]) + 1, max(
            non_null_values, default=None
        )
        preceding_values[key].append(value)

    rng.shuffle(rows)
    unordered_df = create_df(cluster, "key string, at int, value int", rows)
    numbered_df = skew.number_in_groups(
        unordered_df, "key", ["at"], {"best": col("value")}
    )
    assert collect_by_key(numbered_df, "at", "position", "best") == expected
