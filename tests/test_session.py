"""Tests for default session config and concurrent actions."""

from __future__ import annotations

import time

import pytest

from watchmill.session import run_concurrently, set_defaults


def test_defaults_do_not_override_explicit_config(spark):
    session = spark.newSession()
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(explicit_key, "3")
    assert set_defaults(session, {explicit_key: "99", unset_key: "1m"}) == [unset_key]
    assert (session.conf.get(explicit_key), session.conf.get(unset_key)) == ("3", "1m")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []

    def slow_action() -> None:
        time.sleep(0.2)
        finished.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"failing": lambda: 1 / 0, "slow": slow_action})
    assert finished == ["slow"]
