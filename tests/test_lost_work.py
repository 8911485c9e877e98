"""Tests that results are unchanged after partial shuffle data loss, as on executor failure."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests import odd_data
from tests.compare import collect_multiset
from tests.samples import create_events_df
from watchmill.operators import links, silver
from watchmill.operators.frames import count_by_keys
from watchmill.operators.skew import salted_join_summary


def drop_half_of_map_outputs(spark: SparkSession) -> int:
    """Unregister every second shuffle map output and return the number dropped."""
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffles = tracker.shuffleStatuses().valuesIterator()
    dropped_count = 0
    while shuffles.hasNext():
        shuffle = shuffles.next()
        for map_index in range(0, len(shuffle.mapStatuses()), 2):
            shuffle.removeMapOutput(map_index, block_manager_id)
            dropped_count += 1
    tracker.incrementEpoch()
    return dropped_count


def salted_join(events):
    counts_df = count_by_keys(events, "app_name")
    return salted_join_summary(
        events, counts_df, ["app_name"], spread_by=["line_no"], rows_per_slice=10
    )


def device_history(events):
    return links.build_device_history(
        links.build_device_activity(silver.validate_and_deduplicate(events))
    )


@pytest.mark.parametrize("operator", [silver.to_silver, salted_join, device_history])
def test_results_are_unchanged_after_partial_shuffle_loss(cluster, operator):
    result_df = operator(create_events_df(cluster, odd_data.lake_events()))
    expected = collect_multiset(result_df)
    assert drop_half_of_map_outputs(cluster) > 0
    assert collect_multiset(result_df) == expected
