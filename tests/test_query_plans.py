"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from tests.samples import april
from watchmill.operators import silver
from watchmill.queries import audits, profiling, sharing, usage
from watchmill.sources.dataset import Dataset


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def find_event_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet \[_id.*", plan)


@pytest.mark.parametrize(
    "query",
    [
        audits.silver_quality_report,
        profiling.column_profile,
        sharing.sharing_threshold,
        usage.engagement_cube,
    ],
)
def test_report_scans_events_once_without_cross_joins_or_python_udfs(
    cluster, given_folder, query
):
    plan = get_final_plan(query(cluster, given_folder))
    assert len(find_event_scans(plan)) == 1
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", plan)


def test_clean_events_uses_broadcast_join_when_few_contracts_exceed_limit(
    spark, given_folder
):
    session = spark.newSession()
    # Large enough to broadcast the contracts over the device limit, but far too small for all contracts.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    plan = get_final_plan(
        silver.clean_events(Dataset(session, given_folder).events(), device_limit=3)
    )
    assert "BroadcastHashJoin [_salt" in plan and "hashpartitioning(_salt" not in plan


def test_profiling_prunes_unused_columns(cluster, given_folder):
    (scan,) = find_event_scans(
        get_final_plan(profiling.event_id_check(cluster, given_folder))
    )
    assert scan.endswith("ReadSchema: struct<_id:string>")


def test_single_silver_day_pushes_down_filter_and_prunes_columns(cluster, given_folder):
    silver_df = silver.to_silver(Dataset(cluster, given_folder).events([april(2)]))
    (scan,) = find_event_scans(get_final_plan(silver_df))
    assert "EqualTo(file_date,2022-04-02)" in scan and "_index" not in scan


def test_single_landing_day_pushes_down_filter(cluster, given_folder):
    events_df = Dataset(cluster, given_folder).landing().events([april(27)])
    assert "EqualTo(file_name,20220427.json)" in get_final_plan(events_df)
