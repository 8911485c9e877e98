"""Tests for jobs that write multiple reports or lookup tables."""

from __future__ import annotations

import csv

from tests.compare import (
    assert_matches_sql,
    collect_multiset,
    collect_by_key,
    run_reference_sql,
    values,
)
from tests.samples import make_event, mac, write_upload_file, write_inputs
from watchmill.plans import profiling_suite
from watchmill.plans.maker_lookup import refresh_lookup
from watchmill.plans.profiling_suite import profile, profile_folder
from watchmill.queries import profiling, specification
from watchmill.sources.dataset import Dataset

ACTIVE_LISTINGS_SQL = """
-- uses: cleaned_register, raw_devices
SELECT * FROM cleaned_register SEMI JOIN raw_devices USING (oui_hex)
"""


def test_profiling_reports_match_reference_sql(spark, odd_folder, tmp_path):
    profile(Dataset(spark, odd_folder).events(), str(tmp_path))
    written_reports = {path.name for path in tmp_path.iterdir()}
    exact_reports = written_reports - {"headline_metrics", "duration_percentiles"}
    assert (len(written_reports), len(exact_reports)) == (16, 14)
    for name in exact_reports:
        report_df = spark.read.parquet(str(tmp_path / name))
        if name == "mac_prefix_histogram":
            report_df = report_df.drop("prefix_length")
        assert_matches_sql(report_df, specification.load_statement(name), odd_folder)


def test_profile_folder_parses_once_and_counts_skipped_lines(
    spark, tmp_path, monkeypatch
):
    def profile_with_parquet_check(events_df, *args):
        assert {path.rpartition(".")[2] for path in events_df.inputFiles()} == {
            "parquet"
        }
        return profile(events_df, *args)

    monkeypatch.setattr(profiling_suite, "profile", profile_with_parquet_check)
    # The corrupt lines are synthetic.
    write_upload_file(
        tmp_path / "in/20220401.json",
        [make_event(), make_event(mac=None), " ", "{cut", "[]"],
    )
    write_upload_file(tmp_path / "in/20220402.json", [])
    write_upload_file(tmp_path / "in/20220431.json", [make_event(), ""])

    metrics_df = profile_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    expected = {"total_rows": 2, "kept_rows": 1, "blank_lines": 1, "corrupt_lines": 2}
    expected |= {"files_read": 2, "files_ignored": 1}
    assert (
        expected.items() <= collect_by_key(metrics_df, "metric", "metric_value").items()
    )


def test_hot_keys_must_exceed_one_in_ten_thousand_rows(spark, tmp_path):
    contracts = ["above"] * 5 + ["on the bound"] * 4 + ["below"] + [None] * 39_990
    events = [
        make_event(contract=contract, mac=mac(i))
        for i, contract in enumerate(contracts)
    ]
    hot_keys_df = profiling.heavy_keys(
        spark, write_inputs(tmp_path, bronze_events=events)
    )
    assert collect_multiset(hot_keys_df) == {("Contract", "above", 5): 1}


def test_mac_prefixes_are_ranked_per_prefix_length(spark, tmp_path):
    events = [
        make_event(mac=mac(1, prefix)) for prefix in ("AA0000", "AA0000", "AA1111")
    ]
    folder = write_inputs(tmp_path, bronze_events=events)
    histogram_df = profiling.mac_prefix_histogram(spark, folder, lengths=(2, 6))
    ranked_df = histogram_df.select("prefix_length", "rank_no", "prefix", "row_count")
    assert sorted(ranked_df.collect()) == [
        (2, 1, "AA", 3),
        (6, 1, "AA0000", 2),
        (6, 2, "AA1111", 1),
    ]


def test_oui_lookup_is_written_as_sorted_standard_csv(spark, odd_folder, tmp_path):
    dataset = Dataset(spark, odd_folder)
    result = refresh_lookup(dataset.oui_registry(), dataset.events(), str(tmp_path))

    expected = sorted(run_reference_sql(ACTIVE_LISTINGS_SQL, odd_folder))
    assert sorted(collect_multiset(result.lookup).elements()) == expected
    assert values(result.unmatched, "oui_hex") == [
        "000000",
        "123456",
        "AB0123",
        "ABCDEF",
    ]
    assert (result.matched_count, result.active_count) == (4, 8)

    written_rows = []
    for part_file in sorted(tmp_path.glob("oui_lookup/part-*.csv")):
        header, *rows = csv.reader(part_file.read_text(encoding="utf-8").splitlines())
        assert header == result.lookup.columns
        written_rows += [tuple(value or None for value in row) for row in rows]
    assert written_rows == expected
