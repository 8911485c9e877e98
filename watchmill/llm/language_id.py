"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1, and one logistic regression on hashed character n-grams
predicts each bit (Dietterich and Bakiri, 1995). A text is assigned the language whose codeword has
the lowest loss against the predictions, with each bit weighted by its reliability for that language
(Escalera, Pujol and Radeva, "On the decoding process in ternary error-correcting output codes",
2010). Decoding therefore tolerates some bit errors, and a close runner-up marks a text as ambiguous.

Tasks fit the regressions on shards of a bounded sample, and Spark averages their weights.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, pmod, row_number, xxhash64

from watchmill.llm.arrays import (
    to_list_array,
    to_code_points,
    folding_table,
    split_batches_by_text_size,
)
from watchmill.llm.cluster import (
    Batches,
    map_batches,
    ship_package,
    repartition_small_input,
    stored_steps,
)
from watchmill.llm.text import select_id_and_text
from watchmill.sources import files

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 1000
MIN_GAP = 0.5

# These cap the size of the broadcast model: at most 100 bits at 4 bytes per bucket, or 52 MB.
MAX_LANGUAGES = 1000
_BUCKET_BITS = 17

_MAX_NGRAM_LENGTH = 3
_NGRAM_HASH_BASE = 0x9E3779B1
_TEXT_BYTES_PER_BATCH = 1 << 18
_TEXTS_PER_SHARD = 1000
_EPOCHS = 3
_LEARNING_RATE = 0.5
_FRAGMENT_CHARS = 40


def build_codebook(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to six languages, otherwise the best of 100 random codes."""
    if num_languages <= 6:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2.0 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_code = np.resize([1.0, -1.0], num_languages)[:, None].repeat(
        num_bits, axis=1
    )
    candidates = (
        np.random.default_rng(seed).permuted(balanced_code, axis=0)
        for seed in range(100)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _extract_features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's n-gram buckets and the square roots of their relative frequencies.

    Both arrays are empty for a text without letters.
    """
    code_points, offsets = to_code_points(texts)
    letters = folding_table(digits=False)[code_points]
    key_type = np.uint32 if len(texts) < 1 << 32 - _BUCKET_BITS else np.uint64
    start_keys = np.arange(len(texts) + 1, dtype=key_type) << _BUCKET_BITS
    key_prefixes = np.repeat(start_keys[:-1], np.diff(offsets))
    keys, ngram_hashes = [], np.zeros(len(letters) + 1, np.uint32)
    for size in range(1, _MAX_NGRAM_LENGTH + 1):
        ngram_hashes = (ngram_hashes[:-1] + letters[size - 1 :] + 1) * np.uint32(
            _NGRAM_HASH_BASE
        )
        # Requiring a letter at the centre keeps an n-gram within one text and its surrounding spaces.
        centres = slice(size // 2, size // 2 + len(ngram_hashes))
        keys.append(
            (key_prefixes[centres] | ngram_hashes >> 32 - _BUCKET_BITS)[
                letters[centres] > 0
            ]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    buckets, counts = (keys % (1 << _BUCKET_BITS)).astype(np.intp), counts.astype(
        np.float32
    )
    spans = (slice(*pair) for pair in pairwise(np.searchsorted(keys, start_keys)))
    return [
        (buckets[span], np.sqrt(counts[span] / counts[span].sum())) for span in spans
    ]


def _compute_margins(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's per-bit log odds and whether it contains a letter."""
    features = _extract_features(texts)
    margins = [values @ weights.take(buckets, axis=0) for buckets, values in features]
    return np.array(margins, np.float64), np.array(
        [len(values) > 0 for _, values in features]
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier: languages, codewords, per-bit reliability and bucket-by-bit weights."""

    languages: np.ndarray
    codes: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to language probabilities using each codeword's weighted logistic loss."""
        bit_weights = (
            self.reliability
            * self.codes.shape[1]
            / self.reliability.sum(axis=1)[:, None]
        )
        losses = sum(
            np.logaddexp(0, -sign * margins) @ (bit_weights * (self.codes == sign)).T
            for sign in (1, -1)
        )
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return odds / odds.sum(axis=1, keepdims=True)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one NumPy archive."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **vars(self))
        files.write_bytes(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by `save`."""
        return cls(**np.load(io.BytesIO(files.read_bytes(spark, path))))


def _sample_per_language(
    labelled: DataFrame, counts: dict[str, int], texts_per_language: int
) -> DataFrame:
    """Sample up to `texts_per_language` texts per language, with a `label` index and random `rank`."""
    sampling_rates = pa.table(
        {
            "lang": list(counts),
            "label": range(len(counts)),
            "rate": [2 * (texts_per_language + 10) / n for n in counts.values()],
        }
    )
    uniform_hash = pmod(xxhash64("doc_id", "text"), 2**50) / 2**50
    return (
        labelled.join(labelled.sparkSession.createDataFrame(sampling_rates), "lang")
        .filter(uniform_hash < col("rate"))
        .select("label", "text", uniform_hash.alias("draw"))
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy("label").orderBy("draw"))
        )
        .filter(col("rank") <= texts_per_language)
    )


def _fit_shard(shard: pa.Table, codes: np.ndarray) -> pa.Table:
    """Fit every bit's regression on one shard with AdaGrad, returning a row per observed bucket."""
    examples = []
    for batch in split_batches_by_text_size(
        shard.sort_by("draw").to_batches(), _TEXT_BYTES_PER_BATCH
    ):
        texts, targets = batch["text"].to_pylist(), codes[batch["label"].to_numpy()]
        # Augment each text with a fragment of itself so that the model also handles short texts.
        fragments = pa.array(
            [text[len(text) // 2 :][:_FRAGMENT_CHARS] for text in texts]
        )
        for full, fragment, target in zip(
            _extract_features(batch["text"]), _extract_features(fragments), targets
        ):
            examples += [(*full, target), (*fragment, target)]

    weights = np.zeros((1 << _BUCKET_BITS, codes.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, 1e-6)
    for buckets, values, target in examples * _EPOCHS:
        errors = (target - np.tanh(values @ weights[buckets] / 2)) / 2
        gradient = np.outer(values, errors.astype(np.float32))
        squared_grad_sums[buckets] += gradient**2
        weights[buckets] += (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[buckets])
        )
    used_buckets = np.flatnonzero(weights.any(axis=1))
    vectors = to_list_array(
        weights[used_buckets].ravel(), np.arange(len(used_buckets) + 1) * codes.shape[1]
    )
    return pa.table({"key": used_buckets, "vector": vectors})


def _sum_vectors_by_key(vectors: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum vectors by `key` and collect them into a matrix with `key` as the row index."""
    sums = (F.sum(col("vector")[i]).alias(f"sum{i}") for i in range(shape[1]))
    keys, *columns = vectors.groupBy("key").agg(*sums).toArrow().columns
    matrix = np.zeros(shape, np.float32)
    matrix[keys.to_numpy()] = np.column_stack(columns)
    return matrix


def _fit_weights(sample: DataFrame, codes: np.ndarray) -> np.ndarray:
    """Fit the regressions on shards stratified by language and average their weights."""
    num_shards = math.ceil(sample.count() / _TEXTS_PER_SHARD)
    ship_package(sample.sparkSession)
    shard_weights = (
        sample.withColumn("shard", col("rank") % num_shards)
        .repartition(2 * num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _fit_shard(shard, codes), "key long, vector array<float>"
        )
    )
    return (
        _sum_vectors_by_key(shard_weights, (1 << _BUCKET_BITS, codes.shape[1]))
        / num_shards
    )


def _estimate_reliability(
    sample: DataFrame, codes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Count correct predictions per language and bit, with add-one smoothing."""
    broadcast_weights = sample.sparkSession.sparkContext.broadcast(weights)

    def evaluate_bits(batches: Batches) -> Batches:
        for batch in split_batches_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            correct = (
                _compute_margins(batch["text"], broadcast_weights.value)[0]
                * codes[batch["label"].to_numpy()]
                > 0
            )
            yield pa.record_batch(
                {"key": batch["label"], "vector": list(correct.astype(np.int64))}
            )

    bit_results = map_batches(sample, evaluate_bits, "key long, vector array<long>")
    return _sum_vectors_by_key(bit_results, codes.shape) + 1


def fit_languages(
    docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """Train a model on up to `texts_per_language` random (doc_id, text, lang) rows per language.

    Rows with a null language or no letters are dropped, and duplicate rows count once. The id is
    used only for sampling.
    """
    labelled = docs.select("doc_id", "text", col("lang").cast("string"))
    labelled = labelled.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    languages = np.array(list(counts), str)
    codes = build_codebook(len(counts))
    if len(counts) < 2:
        return LanguageModel(
            languages, codes, codes, np.zeros((1 << _BUCKET_BITS, 0), np.float32)
        )
    with stored_steps(docs.sparkSession, "languages") as materialize:
        sample = materialize(_sample_per_language(labelled, counts, texts_per_language))
        weights = _fit_weights(sample, codes)
        return LanguageModel(
            languages, codes, _estimate_reliability(sample, codes, weights), weights
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_gap: float = MIN_GAP
) -> DataFrame:
    """Predict each row's language from its full text, independently of other rows.

    Returns doc_id, lang_pred, score and `ambiguous`. The score is the predicted language's
    probability, and a text is ambiguous if the top two probabilities differ by less than `min_gap`.
    Ties go to the first language by name. Null texts and texts without letters get "und" with
    score 0, as does every text if the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Batches) -> Batches:
        model = broadcast_model.value
        labels = np.array([UNDETERMINED, UNDETERMINED, *model.languages])
        for batch in split_batches_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            margins, has_letter = _compute_margins(batch["text"], model.weights)
            # Pad with two zero columns so that a best and a second-best score always exist.
            probs = np.zeros((len(batch), len(labels)))
            if len(model.languages):
                probs[has_letter, 2:] = model.probabilities(margins[has_letter])
            second, best = np.sort(probs, axis=1)[:, -2:].T
            columns = [
                batch["doc_id"],
                labels[probs.argmax(axis=1)],
                best,
                best - second < min_gap,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "lang_pred", "score", "ambiguous"]
            )

    schema = "doc_id long, lang_pred string, score double, ambiguous boolean"
    return map_batches(
        repartition_small_input(select_id_and_text(docs)), predict, schema
    )
