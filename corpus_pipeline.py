"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

DATA_DIR contains documents.parquet and benchmark.parquet. Each stage's output is checkpointed as
Parquet and read by the next stage, so a restarted run resumes after the last completed stage.

Every stage except the last preserves the input columns, and all stages return an empty table for
empty input. Identical rows are either all kept or all dropped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length

from watchmill.llm import decontamination, line_dedup, quality, queries, simhash
from watchmill.llm.text import has_word
from watchmill.session import build_session
from watchmill.sources import files, scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all those with null or empty text."""
    return quality.keep_good_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents with no words left."""
    deduped_df = line_dedup.deduplicate_lines(docs).filter(has_word(col("text")))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash group. Texts without words form a single group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, queries.table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token a sequence position. Null or empty text yields only an EOS token."""
    return queries.pack_texts(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents, checkpointing their results under `output` if given."""
    output_dir = output or scratch.create_temp_folder(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for stage_number, (stage_name, stage) in enumerate(STAGES, start=1):
        stage_dir = files.join(output_dir, f"{stage_number}_{stage_name}")
        marker_path = files.join(stage_dir, "_FINISHED")
        if not files.exists(spark, marker_path):
            # Each attempt writes to its own directory, so a retry needs no cleanup.
            attempt_name = f"attempt{len(files.names(spark, stage_dir)) + 1}"
            stage(spark, docs, sf_dir).write.parquet(
                files.join(stage_dir, attempt_name)
            )
            files.publish_text(spark, stage_dir, "_FINISHED", attempt_name)
        docs = spark.read.parquet(
            files.join(stage_dir, files.read_text(spark, marker_path))
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="folder for the result of each stage")
    args = parser.parse_args()
    placements = run(build_session(), args.data_dir, args.output_dir)
    placements.groupBy("capacity").agg(
        count_distinct("sequence_id").alias("sequences"),
        F.sum("n_tokens").alias("tokens"),
    ).orderBy("capacity").show()


if __name__ == "__main__":
    main()
