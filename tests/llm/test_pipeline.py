"""End-to-end tests for the corpus pipeline on a synthetic corpus with a case for each stage."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.compare import collect_by_key, values
from tests.llm.samples import create_documents_df, create_df, random_words


def write_corpus(spark, folder, doc_rows, benchmark_rows) -> None:
    docs = create_documents_df(spark, doc_rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    create_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_stages_drop_expected_documents_and_interrupted_run_resumes(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(18)
    long_doc_words = random_words(rng, 20_000)
    first_body, second_body, third_body, footer, benchmark_item = (
        " ".join(random_words(rng, 60)) for _ in range(5)
    )
    texts = {
        1: f"{first_body}\n{footer}",
        2: f"{second_body}\n{footer} changed",
        3: " ".join(long_doc_words),
        4: f"{third_body} {benchmark_item}",
        5: "\n".join(
            " ".join(long_doc_words[start : start + 10])
            for start in range(0, 20_000, 10)
        ),
        6: first_body,
        7: "too short",
        8: "",
        9: None,
    }
    write_corpus(
        spark, tmp_path, [*texts.items(), (1, texts[1])], [(1, benchmark_item)]
    )

    def fail_stage(*_args):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    output_dir = tmp_path / "output"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], fail_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, fail_stage) for name, _ in stages[:2]] + stages[2:],
    )
    placements = corpus_pipeline.run(spark, str(tmp_path), str(output_dir))

    stage_dfs = [
        spark.read.parquet(str(path))
        for path in sorted(output_dir.glob("*/attempt1"))[:-1]
    ]
    expected_ids = [
        [1, 1, 2, 3, 4, 5, 6],
        [1, 1, 2, 3, 4, 5],
        [1, 1, 2, 3, 4],
        [1, 1, 2, 3],
    ]
    assert [values(df, "doc_id") for df in stage_dfs] == expected_ids
    source_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert all(df.dtypes == source_df.dtypes for df in stage_dfs)
    deduped_doc = collect_by_key(
        stage_dfs[-1].filter("doc_id = 2"), "doc_id", "text", "n_chars"
    )
    assert deduped_doc == {2: (second_body, len(second_body))}
    assert values(placements.filter("doc_offset = 0"), "doc_id") == expected_ids[-1]


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
