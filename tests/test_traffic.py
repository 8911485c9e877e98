"""Tests that loads avoid unnecessary shuffle and storage I/O."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_multiset, collect_by_key, values
from tests.samples import april, make_event, create_df, mac, write_inputs
from tests.traffic import shuffles, get_shuffled_types, writes_to
from watchmill.functions import keys
from watchmill.operators import audits, checks, silver
from watchmill.queries.audits import layer_reconciliation
from watchmill.queries.warehouse import one_big_table

EVENTS = [
    make_event(contract=f"HN{n % 7}", mac=mac(n % 7), day=april(1 + n % 2))
    for n in range(40)
]


def test_key_packing_halves_hex_keys_and_is_lossless(spark):
    texts = [
        "61" * 16,
        "a" * 16,
        " " + "a" * 15,
        "a" * 15,
        "AB" * 16,
        "ab" * 16,
        "ab" * 17,
    ]
    texts += ["", " ", None, "é" * 8, "g" * 32, "ab" * 16 + "\n"]
    df = create_df(spark, "key string", [(text,) for text in texts])
    packed_df = keys.pack_keys(df, "key")
    assert collect_multiset(keys.unpack_keys(packed_df, "key")) == collect_multiset(df)
    assert packed_df.first().key == b"a" * 16


def test_standalone_one_big_table_shuffles_only_packed_fact_keys(cluster, tmp_path):
    folder = write_inputs(tmp_path, bronze_events=EVENTS)
    with writes_to("/one_big_table") as writes:
        wide_df = one_big_table(cluster, folder)
    assert get_shuffled_types("fact_view_key", writes[0].shuffles) == {"binary"}
    assert values(wide_df, "contract_id") == sorted(event.contract for event in EVENTS)


def test_data_quality_checks_shuffle_packed_values(cluster):
    df = create_df(cluster, "key string", [("ab" * 16,), ("ab" * 16,), ("AB" * 16,)])
    quality_checks = [
        checks.Unique("fact", "key"),
        checks.AcceptedValues("fact", "key", ("ab" * 16,)),
    ]
    results_df = checks.run_checks(quality_checks, lambda _: df)
    assert get_shuffled_types("value", shuffles(results_df)) == {"binary"}
    assert values(results_df, "failures") == [1, 1]


def test_reconciliation_writes_history_without_shuffling_events(cluster, tmp_path):
    folder = write_inputs(tmp_path, bronze_events=EVENTS)
    with writes_to("/viewing_history/") as writes:
        reconciliation_df = layer_reconciliation(cluster, folder)
    assert not get_shuffled_types("event_id", writes[0].shuffles)
    assert values(reconciliation_df, "balanced") == [True, True]


def test_orphan_key_check_shuffles_packed_keys(cluster):
    fact_df = create_df(
        cluster, "app_key string, duration_seconds long", [("a" * 32, 1), ("b" * 32, 2)]
    )
    orphans_df = audits.orphan_keys(
        fact_df, {"app_key": create_df(cluster, "app_key string", [("a" * 32,)])}
    )
    assert get_shuffled_types("key_value", shuffles(orphans_df)) == {"binary"}
    assert collect_by_key(orphans_df, "key_value", "total_seconds") == {"b" * 32: 2}
