"""Detect documents that contain benchmark items, even if reordered, using greedy string tiling.

Tiling (Wise, "String similarity via greedy string tiling and running Karp-Rabin matching", 1993)
marks the longest run of words shared by a document and an item, then repeats on the unmarked words.
Coverage is the fraction of the item's words covered by these tiles. A document is contaminated if
coverage reaches a threshold, or if a single tile is too long to be a coincidence.

Every tile consists of seeds: shared word n-grams of the minimum match length. A single pass reduces
each document to an excerpt: the words covered by seeds that pass a Bloom filter built from the
benchmark. Only excerpts are shuffled, joined with the items' seeds and tiled, so neither side has
to fit in memory.
"""

from __future__ import annotations

from collections import defaultdict, deque
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from watchmill.llm.arrays import (
    to_list_array,
    to_code_points,
    folding_table,
    split_batches_by_text_size,
)
from watchmill.llm.cluster import (
    Batches,
    Materializer,
    map_batches,
    repartition_small_input,
    stored_steps,
    exclude_doc_ids,
)
from watchmill.llm.text import select_id_and_text
from watchmill.sources import scratch

_TEXT_BYTES_PER_BATCH = 1 << 19

# Bloom filter cells are 64 bits, so this caps the broadcast at 32 MB. Beyond roughly ten million
# seeds the filter lets through more false positives, which the join then drops.
_MAX_FILTER_CELLS = 1 << 22
_FILTER_SHIFTS = (40, 46, 52, 58)

# Odd multipliers for the polynomial hashes, and the code points treated as single-character words:
# kana and ideographs, whose scripts are written without spaces.
_CHAR_HASH_BASE = 0x9E3779B97F4A7C15
_WORD_HASH_BASE = 0xBF58476D1CE4E5B9
_CJK_RANGE = (0x3040, 0x9FFF)

_TILE_TYPE = pa.struct(
    [("item_word", pa.int32()), ("doc_word", pa.int32()), ("n_words", pa.int32())]
)
_OVERLAPS_SCHEMA = """
    doc_id long, item_id long, coverage double,
    tiles array<struct<item_word: int, doc_word: int, n_words: int>>
"""


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for flagging a document as contaminated.

    `min_match` is the minimum tile length in words. A document is flagged if its coverage of an
    item reaches `threshold`, or if a single tile has at least `long_tile` words.
    """

    min_match: int = 5
    threshold: float = 0.5
    long_tile: int | None = 10

    def __post_init__(self) -> None:
        upper_bound = self.long_tile or self.min_match
        if not (1 <= self.min_match <= upper_bound and 0 < self.threshold <= 1):
            raise ValueError(
                "1 <= min_match <= long_tile and 0 < threshold <= 1 must hold"
            )


DEFAULT_CRITERIA = ContaminationCriteria()


class _KarpRabin:
    """Polynomial rolling hash that hashes any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray, base: int) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers(base, len(values)), out=self._sums[1:])
        self._shifts = self._powers(pow(base, -1, 2**64), len(values))

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.broadcast_to(np.uint64(base), count))

    def runs(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash each [start, stop) slice, mixing the result so all bits are well distributed."""
        hashes = (self._sums[stops] - self._sums[starts]) * self._shifts[starts]
        hashes = (hashes ^ hashes >> 32) * np.uint64(_WORD_HASH_BASE)
        return hashes ^ hashes >> 29


class _HashedWords:
    """Word and seed hashes for a batch. Words are case-insensitive runs of letters and digits."""

    def __init__(self, texts: pa.Array, min_match: int) -> None:
        chars, text_bounds = to_code_points(texts)
        chars = folding_table(digits=True)[chars]
        in_word = chars > 0
        is_cjk = (chars >= _CJK_RANGE[0]) & (chars <= _CJK_RANGE[1])
        boundaries = (
            np.flatnonzero((in_word[1:] != in_word[:-1]) | is_cjk[1:] | is_cjk[:-1]) + 1
        )
        starts = boundaries[in_word[boundaries]]
        stops = boundaries[in_word[boundaries - 1]]
        self.hashes = _KarpRabin(chars, _CHAR_HASH_BASE).runs(starts, stops)
        self.bounds = np.searchsorted(starts, text_bounds)

        text_ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        self.seed_starts = np.flatnonzero(
            np.arange(len(starts)) + min_match <= text_ends
        )
        hasher = _KarpRabin(self.hashes, _WORD_HASH_BASE)
        self.seeds = hasher.runs(self.seed_starts, self.seed_starts + min_match)

    def per_text(self, values: np.ndarray, word_positions: np.ndarray) -> pa.ListArray:
        """Group `values` into one list per text, given their ascending word positions."""
        return to_list_array(
            values.view(np.int64), np.searchsorted(word_positions, self.bounds)
        )


def _hash_items(batches: Batches, min_match: int) -> Batches:
    for batch in split_batches_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
        words = _HashedWords(batch["text"], min_match)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "item_words": to_list_array(words.hashes.view(np.int64), words.bounds),
                "seeds": words.per_text(words.seeds, words.seed_starts),
            }
        )


def _build_seed_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter: a seed's low bits select a cell, and its high bits four bits in it."""
    cells = np.zeros(
        min(1 << (4 * seeds.count()).bit_length(), _MAX_FILTER_CELLS), np.int64
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in _FILTER_SHIFTS
    )
    masks = (
        seeds.groupBy(pmod("seed", len(cells))).agg(bit_or(expr(mask_expr))).toArrow()
    )
    cells[masks[0].to_numpy()] = masks[1].to_numpy()
    return cells.view(np.uint64)


def _extract_excerpts(
    batches: Batches, seed_filter: Broadcast, min_match: int
) -> Batches:
    """Yield each document's Bloom filter hits, with the words they cover and their positions.

    Documents with no hits are dropped.
    """
    cells = seed_filter.value
    for batch in split_batches_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
        words = _HashedWords(batch["text"], min_match)
        cell = cells[words.seeds & len(cells) - 1]
        might_contain = np.uint64(1)
        for shift in _FILTER_SHIFTS:
            might_contain = might_contain & cell >> (words.seeds >> shift & 63)
        hits = np.flatnonzero(might_contain)
        starts = words.seed_starts[hits]
        covered = np.unique(starts[:, None] + np.arange(min_match))
        text_starts = words.bounds[
            np.searchsorted(words.bounds, covered, side="right") - 1
        ]
        excerpts = pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "seeds": words.per_text(words.seeds[hits], starts),
                "words": words.per_text(words.hashes[covered], covered),
                "positions": words.per_text(covered - text_starts, covered),
            }
        )
        yield excerpts.filter(excerpts["seeds"].value_lengths().to_numpy() > 0)


def _select_prefix_seeds(
    item_seeds: DataFrame,
    doc_seeds: DataFrame,
    criteria: ContaminationCriteria,
    materialize: Materializer,
) -> DataFrame:
    """Select seeds for each item such that every document it contaminates contains at least one.

    This is prefix filtering: a document that covers `needed` words must cover one outside the
    item's needed - 1 most frequent, and a long tile always contains its own rarest seed. Pruning
    the other seeds stops a common phrase from pairing every item and document that contain it.
    """
    matched_seeds = item_seeds.join(
        materialize(doc_seeds.groupBy("seed").count()), "seed"
    )
    word_position = explode(sequence("start", col("start") + criteria.min_match - 1))
    words = (
        matched_seeds.withColumn("word", word_position)
        .groupBy("item", "needed", "word")
        .agg(F.max("count").alias("documents"), collect_list("seed").alias("seeds"))
    )
    frequency_window = Window.partitionBy("item").orderBy(desc("documents"), "word")
    ranked = words.withColumn("rank", row_number().over(frequency_window))
    prefix_seeds = ranked.filter("rank >= needed").select(
        "item", explode("seeds").alias("seed")
    )
    if criteria.long_tile:
        lookahead = criteria.long_tile - criteria.min_match
        tile_window = (
            Window.partitionBy("item").orderBy("start").rangeBetween(0, lookahead)
        )
        rarest = F.min(struct("count", "seed")).over(tile_window).seed
        tile_seeds = matched_seeds.select(
            "item", when(F.count("*").over(tile_window) > lookahead, rarest)
        )
        prefix_seeds = prefix_seeds.union(tile_seeds).filter("seed IS NOT NULL")
    return materialize(prefix_seeds.distinct())


def greedy_tiles(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return the tiles (item start, text start, length) of two uint64 sequences, longest first.

    Ties are broken by earliest position in the item, then in the text. The longest match length is
    found by binary search, so repetitive texts cost no more than others.
    """
    states = [
        (_KarpRabin(seq, _WORD_HASH_BASE), np.zeros(len(seq), bool))
        for seq in (item, text)
    ]
    (_, item_marks), (_, text_marks) = states

    def hash_unmarked_runs(length: int) -> list[tuple[np.ndarray, np.ndarray]]:
        runs = []
        for hasher, marks in states:
            marked_counts = np.concatenate([[0], np.cumsum(marks)])
            starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
            runs.append((starts, hasher.runs(starts, starts + length)))
        return runs

    def has_match(length: int) -> bool:
        (_, item_hashes), (_, text_hashes) = hash_unmarked_runs(length)
        return not set(item_hashes.tolist()).isdisjoint(text_hashes.tolist())

    tiles, length = [], min(len(item), len(text))
    while length >= min_match and has_match(min_match):
        low, probe = min_match, length
        while low < length:
            low, length = (probe, length) if has_match(probe) else (low, probe - 1)
            probe = (low + length + 1) // 2
        item_runs, text_runs = (
            zip(offsets.tolist(), hashes.tolist())
            for offsets, hashes in hash_unmarked_runs(length)
        )
        spans_by_hash = defaultdict(deque)
        for start, run_hash in text_runs:
            spans_by_hash[run_hash].append(slice(start, start + length))
        for start, run_hash in item_runs:
            item_span = slice(start, start + length)
            while spans_by_hash[run_hash] and not item_marks[item_span].any():
                text_span = spans_by_hash[run_hash].popleft()
                if not text_marks[text_span].any() and np.array_equal(
                    item[item_span], text[text_span]
                ):
                    item_marks[item_span] = text_marks[text_span] = True
                    tiles.append((start, text_span.start, length))
        length -= 1
    return tiles


def _tile_pairs(batches: Batches, criteria: ContaminationCriteria) -> Batches:
    """Yield the coverage and tiles of each (excerpt, item) pair that meets the criteria."""
    for batch in batches:
        tilings = []
        for row in zip(batch["item_words"], batch["words"], batch["positions"]):
            item, words, positions = (field.values.to_numpy() for field in row)
            # Insert a non-matching sentinel wherever the excerpt skips words.
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            words, positions = np.insert(words, gaps, 0), np.insert(positions, gaps, -1)
            tiles = greedy_tiles(
                item.view(np.uint64), words.view(np.uint64), criteria.min_match
            )
            tilings.append(
                sorted(
                    (item_start, positions[text_start], length)
                    for item_start, text_start, length in tiles
                )
            )
        lengths = [[0, *(length for *_, length in tiles)] for tiles in tilings]
        n_covered, max_length = (
            np.array(list(map(agg_func, lengths))) for agg_func in (sum, max)
        )
        has_long_tile = max_length >= (criteria.long_tile or np.inf)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "item_id": batch["item_id"],
                "coverage": n_covered / batch["item_words"].value_lengths().to_numpy(),
                "tiles": pa.array(tilings, pa.list_(_TILE_TYPE)),
            }
        ).filter(has_long_tile | (n_covered >= batch["needed"].to_numpy()))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Find all pairs of a document and a benchmark item (item_id, text) that meet the criteria.

    Returns doc_id, item_id, coverage and tiles, with zero-based word offsets. Case and punctuation
    are ignored. Null texts and texts shorter than `min_match` words never match. Input rows are
    deduplicated, and null ids are preserved.
    """
    spark = docs.sparkSession
    min_match = criteria.min_match
    with stored_steps(spark, "tiling") as materialize:
        items = map_batches(
            benchmark.select(col("item_id").cast("long"), "text").distinct(),
            partial(_hash_items, min_match=min_match),
            "item_id long, item_words array<long>, seeds array<long>",
        )
        threshold = lit(criteria.threshold).cast("decimal(10, 9)")
        min_words = ceil(size("item_words") * threshold).cast("int")
        items = items.withColumns(
            {"item": xxhash64("item_id", "item_words"), "needed": min_words}
        )
        items = materialize(items.dropDuplicates(["item"]))
        item_seeds = items.select(
            "item", "needed", posexplode("seeds").alias("start", "seed")
        )

        seed_filter = spark.sparkContext.broadcast(_build_seed_filter(item_seeds))
        excerpts = map_batches(
            repartition_small_input(select_id_and_text(docs)),
            partial(_extract_excerpts, seed_filter=seed_filter, min_match=min_match),
            "doc_id long, seeds array<long>, words array<long>, positions array<long>",
        )
        key_cols = ["doc_id", "content"]
        excerpts = excerpts.withColumn("content", xxhash64("words", "positions"))
        excerpts = materialize(
            excerpts.dropDuplicates(key_cols).withColumn("excerpt", struct(*key_cols))
        )
        doc_seeds = excerpts.select(
            "excerpt", explode(array_distinct("seeds")).alias("seed")
        )

        prefix_seeds = _select_prefix_seeds(
            item_seeds, doc_seeds, criteria, materialize
        )
        pairs = (
            doc_seeds.join(prefix_seeds, "seed").select("excerpt", "item").distinct()
        )
        pairs = pairs.join(excerpts.drop("seeds"), "excerpt").join(
            items.drop("seeds"), "item"
        )
        overlaps = map_batches(
            pairs, partial(_tile_pairs, criteria=criteria), _OVERLAPS_SCHEMA
        )
        return scratch.materialize(overlaps, "overlaps")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Return each distinct doc_id with a `contaminated` flag and its highest-coverage overlap."""
    overlaps = find_overlaps(docs, benchmark, criteria)
    best_overlap = F.max(struct("coverage", "item_id", "tiles")).alias("best")
    contaminated_docs = overlaps.groupBy(col("doc_id").alias("found_id")).agg(
        best_overlap
    )
    return (
        docs.select("doc_id")
        .distinct()
        .join(contaminated_docs, expr("doc_id <=> found_id"), "left")
        .select("doc_id", isnotnull("best").alias("contaminated"), "best.*")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Drop rows whose doc_id `flag_contaminated` would flag, preserving all columns."""
    return exclude_doc_ids(docs, find_overlaps(docs, benchmark, criteria))
