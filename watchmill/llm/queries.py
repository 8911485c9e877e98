"""Queries that apply the corpus operators to a data directory, as functions of (spark, data_dir).

The directory contains documents.parquet and, for some queries, pages.parquet, benchmark.parquet or
conversations.parquet. The tokenizer file uses the `tokenizers` library format.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    explode,
    expr,
    format_string,
    greatest,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from watchmill.llm import (
    chat,
    decontamination,
    host_reputation,
    language_id,
    line_dedup,
    packing,
    quality,
    simhash,
)
from watchmill.llm.bit_packing import TokenDataset
from watchmill.llm.cluster import repartition_small_input
from watchmill.llm.host_reputation import ALLOW, BLOCK, UrlRule
from watchmill.llm.tokenizer import ID_TYPE, Vocabulary
from watchmill.sources import files, scratch

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

_SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MARKUP_PATTERN = (
    r"(?is)<(script|style|nav)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"
)
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}


def load_reference_sql(name: str) -> str:
    """Read the DuckDB reference query `<name>.sql` from this module's directory."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the data directory."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return `path`, falling back to the default tokenizer file in $TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _extract_visible_text(html: Column) -> Column:
    text = regexp_replace(html, _MARKUP_PATTERN, " ")
    for entity, character in _HTML_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return text


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Return url and `good` (its text passes the quality rules) for each page with non-null HTML."""
    texts = repartition_small_input(
        pages.filter("html IS NOT NULL").select("url", "html")
    ).select("url", explode(array(_extract_visible_text(col("html")))).alias("text"))
    return texts.select(
        "url", quality.verdict(quality.RULES).rejected_by.isNull().alias("good")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using URL rules or host reputation."""
    pages = table(spark, data_dir, "pages")
    return host_reputation.classify_urls(pages, page_outcomes(pages), URL_RULES)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and report the lines removed from each document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = line_dedup.deduplicate_lines(docs, report_as="removed_lines")
    return deduplicated.withColumn("n_removed_lines", size("removed_lines"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing half of a benchmark item in any order, or ten consecutive words."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest doc_id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third from training for evaluation."""
    docs = table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = language_id.fit_languages(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def pack_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Assign tokenized documents, each ending in an EOS token, to positions in training sequences."""
    vocabulary = Vocabulary(docs.sparkSession, resolve_tokenizer_path(tokenizer))
    return packing.pack_documents(vocabulary.lengths(docs, END_ID))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's placement in packed sequences of 512 to 8192 tokens."""
    return pack_texts(table(spark, data_dir, "documents"), tokenizer)


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training windows with loss masks."""
    return chat.format_conversations(table(spark, data_dir, "conversations"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse formatted windows into counts and digests for reconciliation with the source."""

    def concat_parts(parts: Column) -> Column:
        return array_join(parts, "")

    def serialize_turn(turn: Column) -> Column:
        return concat_ws("\n", turn.role, turn.text, lit(""))

    text = col("text")
    new_turns = F.filter(chat.parse_turns(text), lambda _, i: i >= col("n_repeated"))
    parsed = windows.withColumn("turns", new_turns).select(
        "conv_id",
        "first_turn",
        size("turns").alias("n_turns"),
        concat_parts(transform("turns", serialize_turn)).alias("turns"),
        concat_parts(chat.extract_masked_texts(text, col("loss_spans"))).alias("loss"),
        length(text).alias("chars"),
    )
    sorted_windows = sort_array(collect_list(struct("first_turn", "turns", "loss")))
    return parsed.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        sha2(concat_parts(sorted_windows.turns), 256).alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        sha2(concat_parts(sorted_windows.loss), 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write bit-packed token files, then read back each document's token count and checksum."""
    dataset = TokenDataset(spark, folder or scratch.create_temp_folder(spark, "tokens"))
    vocabulary = Vocabulary(
        spark, resolve_tokenizer_path(tokenizer), special_as_text=False
    )
    dataset.write(table(spark, data_dir, "documents"), vocabulary, END_ID)
    return dataset.read(as_bytes=True).select(
        "doc_id",
        "start",
        expr(f"octet_length(ids) DIV {ID_TYPE.itemsize}").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic signals, with flags for failing a base rule and passing all rules."""
    evaluated = quality.evaluate_documents(
        table(spark, data_dir, "documents"), report=_SIGNALS
    )
    signals = {name: col(name) for name in _SIGNALS}
    base_failed = greatest(*(rule.rejects(signals) for rule in quality.BASE_RULES))
    return evaluated.select(
        "doc_id", *_SIGNALS, base_failed.alias("base_failed"), "kept"
    )
