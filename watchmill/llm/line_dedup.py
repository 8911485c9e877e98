"""Near-duplicate line removal using an exact set-similarity join.

Each line is treated as a set of unnormalized words. It is removed if its Jaccard similarity to any
earlier line in the corpus, by doc_id and line number, is at least the threshold. The join follows
Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008):

1. Words are hashed once and counted, and each line's words are sorted by ascending frequency.
2. Exact duplicates are removed by digest, so only first occurrences enter the join.
3. Similar lines must share a prefix token. Lines are joined on those tokens, and the join condition
   prunes pairs using bit signature, length and positional filters.
4. The few remaining candidate pairs are verified against their actual words.

One match is enough to mark a line as a duplicate. Hot tokens, shared by many near-duplicates, are
therefore joined in batches of increasing size ("waves"), with only unmatched lines probing the next
wave. The cost per wave is roughly linear in the group size, avoiding an all-pairs comparison.
Everything runs in Spark SQL.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    arrays_zip,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    crc32,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    log2,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from watchmill.llm.cluster import (
    Materializer,
    default_settings,
    repartition_small_input,
    stored_steps,
)
from watchmill.llm.text import (
    bind,
    select_id_and_text,
    split_lines,
    whitespace_to_spaces,
)
from watchmill.operators.frames import estimate_source_bytes, union_all
from watchmill.sources import scratch

SIMILARITY_THRESHOLD = 0.8
HOT_TOKEN_THRESHOLD = 128

# The word frequency table scales with the input, within this range of bucket index bits.
_BUCKET_BITS_RANGE = (12, 22)
_BYTES_PER_BUCKET = 2048
# The document bitmap scales with that table, in 64-bit cells, up to 2 MB.
_BUCKETS_PER_CELL = 16

# Aggregation is several times faster in Spark's first-level hash map, which defaults to 16 bits.
_FAST_HASH_MAP_BITS_KEY = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
_FAST_HASH_MAP_BITS = 20
_BYTES_PER_COUNT = 128 << 20

# Materialized and cached data is mostly hashes, which do not benefit from dictionary encoding.
_NO_DICTIONARY_SETTINGS = {
    "parquet.enable.dictionary": "false",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

_HOT_TOKEN_SAMPLING_FACTOR = 8
_FIRST_WAVE_SIZE = 8
_WAVE_GROWTH = 16
_LONG_LINE_WORDS = 64
_TEXT_KEY = ["doc_id", "version"]
_LINE_KEY = ["doc_id", "place"]
_EARLIER_LINE_KEY = ["earlier_doc_id", "earlier_place"]
_DIGEST_COLUMNS = ["digest0", "digest1"]
_FILTER_COLUMNS = ["size", "signature", "half_signature"]


def _version() -> Column:
    """Return a checksum that distinguishes different texts with the same doc_id.

    A line's `place` packs this checksum into its low 32 bits and the line number into its high 32.
    """
    return crc32(col("text").cast("binary")).alias("version")


def _group_lines_by_document(lines: DataFrame) -> DataFrame:
    """Collect line `numbers` per document version, for joining to the much larger documents."""
    position = col("place")
    return (
        lines.groupBy("doc_id", position.bitwiseAND(2**32 - 1).alias("version"))
        .agg(collect_set(shiftright(position, 32).cast("int")).alias("numbers"))
        .hint("shuffle_hash")
    )


def _line_position() -> Column:
    return (shiftleft(col("line_no").cast("long"), 32) + col("version")).alias("place")


def _word_set(line: Column) -> Column:
    return array_remove(array_distinct(split(whitespace_to_spaces(line), " ")), "")


def _array_literal(values: list[int]) -> Column:
    """Build a constant array, passing the values to the JVM as one string in a single call."""
    return split(lit(" ".join(map(str, values))), " ").cast("array<long>")


def _hash_to_bit_mask(hash_value: Column) -> Column:
    """Return a 64-bit mask with one bit set, selected by the hash's lowest six bits."""
    return call_function("shiftleft", expr("1L"), hash_value)


def _bucket_bits(df: DataFrame) -> int:
    min_bits, max_bits = _BUCKET_BITS_RANGE
    return min(
        max((estimate_source_bytes(df) // _BYTES_PER_BUCKET).bit_length(), min_bits),
        max_bits,
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each line's key, digests, size and `words` (a 32-bit hash per distinct word).

    Words are deduplicated by 64-bit hash, so those that collide on 32 bits still count separately.
    """
    line = col("line")
    hashes = transform(
        split(whitespace_to_spaces(line), " "), lambda word: xxhash64(word)
    )
    lines = docs.select(
        "*", posexplode(split_lines(col("text"))).alias("line_no", "line")
    )
    return lines.select(
        "doc_id",
        _line_position(),
        *(
            xxhash64(lit(seed), line).alias(name)
            for seed, name in enumerate(_DIGEST_COLUMNS)
        ),
        array_remove(array_distinct(hashes), xxhash64(lit(""))).alias("words"),
    ).select(
        *_LINE_KEY,
        *_DIGEST_COLUMNS,
        F.size("words").alias("size"),
        transform("words", lambda word: shiftright(word, 32).cast("int")).alias(
            "words"
        ),
    )


def _compute_frequency_levels(lines: DataFrame) -> list[int]:
    """Return floor(4 * log2(count)) for each word hash bucket, counted over all lines.

    A bounded lookup table lets each line's words be sorted locally, whereas a join would shuffle
    every word twice. Any ordering gives the same result; collisions only make a word seem less rare.
    """
    spark = lines.sparkSession
    bits = _bucket_bits(lines)
    levels = [0] * (1 << bits)
    # Limit the task count: each task shuffles nearly the whole table, however few lines it reads.
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        estimate_source_bytes(lines) // _BYTES_PER_COUNT,
    )
    counts = (
        lines.coalesce(num_tasks)
        .select(explode("words").alias("word"))
        .groupBy(col("word").bitwiseAND(len(levels) - 1).alias("bucket"))
        .count()
    )
    packed_entries = collect_list(col("bucket") * 256 + floor(4 * log2("count")))
    with default_settings(
        spark, {_FAST_HASH_MAP_BITS_KEY: str(min(bits, _FAST_HASH_MAP_BITS))}
    ):
        chunks = counts.groupBy(col("bucket") % 64).agg(packed_entries).collect()
    for _, chunk in chunks:
        for entry in chunk:
            levels[entry // 256] = entry % 256
    return levels


def _find_first_occurrences(
    lines: DataFrame, levels: list[int], threshold: Fraction
) -> DataFrame:
    """Return the first position, size, signatures and prefix of each distinct non-blank line."""
    # Spark interprets higher-order function lambdas per element, so keep these expressions small.
    level_lookup = _array_literal(levels)

    def to_token(word: Column) -> Column:
        """Encode a word as a non-nullable token, so that Spark sorts tokens as primitives."""
        level = coalesce(level_lookup[word.bitwiseAND(len(levels) - 1)], expr("0L"))
        return shiftleft(level, 32) + word

    def compute_signature(words: Column) -> Column:
        """XOR one bit per word, so Hamming distance is a lower bound on the differing words."""
        return aggregate(
            words, expr("0L"), lambda acc, word: acc.bitwiseXOR(_hash_to_bit_mask(word))
        )

    words = col("words")
    size = F.size("words").cast("long")
    max_distance = 1 - threshold
    max_missing = call_function(
        "div", size * max_distance.numerator, lit(max_distance.denominator)
    )
    half_signature = when(
        size >= _LONG_LINE_WORDS,
        compute_signature(F.filter(words, lambda word: word > 0)),
    )
    return (
        lines.groupBy(_DIGEST_COLUMNS)
        .agg(F.min(struct(*_LINE_KEY, words)).alias("first"))
        .select("first.*")
        .select(
            *_LINE_KEY,
            size.alias("size"),
            compute_signature(words).alias("signature"),
            half_signature.alias("half_signature"),
            F.slice(sort_array(transform(words, to_token)), 1, max_missing + 1).alias(
                "prefix"
            ),
        )
    )


def _split_exact_duplicates(
    docs: DataFrame, threshold: Fraction, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return first occurrences and the keys of their exact duplicates, tokenizing only once."""
    # Spark's cache copies arrays in bulk, whereas Parquet would encode them element by element.
    lines = _hash_lines(docs).persist(StorageLevel.DISK_ONLY)
    try:
        levels = _compute_frequency_levels(lines)
        non_blank = lines.filter("size > 0")
        distinct_lines = materialize(
            _find_first_occurrences(non_blank, levels, threshold)
        )
        duplicates = non_blank.select(_LINE_KEY).join(
            distinct_lines.hint("shuffle_hash"), _LINE_KEY, "left_anti"
        )
        return distinct_lines, materialize(duplicates)
    finally:
        lines.unpersist()


def _is_in_short_prefix(threshold: Fraction) -> Column:
    """Check whether a posting is in the short prefix, which suffices for a pair's smaller line."""
    return _meets_similarity_threshold(
        col("size") - col("rank"), 2 * col("size"), threshold
    )


def _build_postings(
    distinct_lines: DataFrame,
    threshold: Fraction,
    crowd: int,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Explode prefixes into regular postings and hot-token postings, the latter with a `wave`.

    Near-duplicates share runs of rare tokens, unlike other lines. A token is therefore hot if at
    least `crowd` lines share a prefix bigram containing it. Counts are estimated from a sample,
    since the split affects only performance.
    """
    sample = distinct_lines.filter(
        pmod(F.hash(*_LINE_KEY), _HOT_TOKEN_SAMPLING_FACTOR) == 0
    )
    next_tokens = F.slice("prefix", 2, F.size("prefix")).alias("next")
    bigrams = posexplode(arrays_zip(col("prefix").alias("token"), next_tokens))
    hot_tokens = materialize(
        sample.select("size", bigrams.alias("rank", "run"))
        .filter(isnotnull("run.next") | _is_in_short_prefix(threshold))
        .select("run.*")
        .groupBy("token", "next")
        .agg((count("*") * _HOT_TOKEN_SAMPLING_FACTOR).alias("lines"))
        .filter(col("lines") >= crowd)
        .select(explode(array_compact(array("token", "next"))).alias("token"), "lines")
        .groupBy("token")
        .agg(F.max("lines").alias("lines"))
    )
    postings = distinct_lines.select(
        *_LINE_KEY, *_FILTER_COLUMNS, posexplode("prefix").alias("rank", "token")
    )
    random_rank = (pmod(xxhash64(*_LINE_KEY), 2**50) + 1) / 2**50 * col("lines")
    wave = greatest(
        ceil(log(float(_WAVE_GROWTH), random_rank / _FIRST_WAVE_SIZE)), lit(0)
    )
    hot_postings = (
        postings.join(hot_tokens, "token").withColumn("wave", wave).drop("lines")
    )
    return postings.join(hot_tokens, "token", "left_anti"), materialize(hot_postings)


def _find_regular_candidates(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join postings to find candidate pairs, with the larger line on the probe side."""
    partitioned = postings.repartition("token")
    # Unlike a filter, a generator is not pushed below the shuffle, so both sides reuse the exchange.
    index = partitioned.select(
        "*", explode(when(_is_in_short_prefix(threshold), array(lit(0))))
    )
    return _find_candidate_pairs(partitioned, index, ["size", *_LINE_KEY], threshold)


def _find_wave_candidates(
    unmatched: DataFrame, wave: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find candidate pairs between unmatched lines and earlier lines in a wave.

    At least one posting of a pair must be in its short prefix. Postings outside it probe an odd join
    key that indexes only short-prefix postings, so lines that merely share a template never join.
    """
    even_key = 2 * col("token")
    odd_key = 2 * col("token") + 1
    in_short_prefix = _is_in_short_prefix(threshold)
    probes = unmatched.withColumn(
        "token", when(in_short_prefix, even_key).otherwise(odd_key)
    )
    index = wave.withColumn(
        "token", explode(array_compact(array(even_key, when(in_short_prefix, odd_key))))
    )
    return _find_candidate_pairs(probes, index, _LINE_KEY, threshold)


def _find_candidate_pairs(
    probes: DataFrame, index: DataFrame, order: list[str], threshold: Fraction
) -> DataFrame:
    """Join probe lines to indexed lines preceding them in `order`, applying all pruning filters."""

    def struct_of(side: str, columns: list[str]) -> Column:
        return struct(*(f"{side}.{name}" for name in columns))

    size_a, size_b = col("a.size"), col("b.size")
    numerator = threshold.numerator
    denominator = threshold.denominator

    def is_within_max_distance(distance: Column) -> Column:
        return (denominator + numerator) * distance <= (denominator - numerator) * (
            size_a + size_b
        )

    full_xor, half_xor = (
        expr(f"a.{name} ^ b.{name}") for name in ("signature", "half_signature")
    )
    split_distance = bit_count(half_xor) + bit_count(full_xor.bitwiseXOR(half_xor))
    # Apply the signature filter first, because it alone rejects nearly all pairs.
    condition = (
        expr("a.token = b.token")
        & is_within_max_distance(bit_count(full_xor))
        & (denominator * least(size_a, size_b) >= numerator * greatest(size_a, size_b))
        & _meets_similarity_threshold(
            least(size_a - col("a.rank"), size_b - col("b.rank")),
            size_a + size_b,
            threshold,
        )
        & is_within_max_distance(zeroifnull(split_distance))
        & (struct_of("b", order) < struct_of("a", order))
    )
    line_keys = struct_of("a", _LINE_KEY), struct_of("b", _LINE_KEY)
    # A sort-merge join keeps each token's rows contiguous in memory, unlike a hash join.
    return (
        probes.alias("a")
        .join(index.alias("b").hint("merge"), condition)
        .select(greatest(*line_keys), least(*line_keys), size_a + size_b)
        .toDF("later", "earlier", "sizes")
        .select("later.*", "earlier.*", "sizes")
        .toDF(*_LINE_KEY, *_EARLIER_LINE_KEY, "sizes")
        .distinct()
    )


def _meets_similarity_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with this overlap meet the Jaccard threshold, in exact arithmetic."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return (denominator + numerator) * overlap.cast(
        "long"
    ) >= numerator * size_sum.cast("long")


def _prefilter_documents(docs: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Prune documents before the shuffle with a bitmap of requested ids, allowing false positives."""
    bitmap = [0] * ((1 << _bucket_bits(docs)) // _BUCKETS_PER_CELL)
    id_hash = F.hash("doc_id")
    cell_index = shiftright(id_hash, 6).bitwiseAND(len(bitmap) - 1)
    for i, bits in (
        line_keys.groupBy(cell_index).agg(bit_or(_hash_to_bit_mask(id_hash))).collect()
    ):
        bitmap[i] = bits
    return docs.filter(
        get(_array_literal(bitmap), cell_index).bitwiseAND(_hash_to_bit_mask(id_hash))
        != 0
    )


def _fetch_lines(docs: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Look up the text for each line key and return it in a `line` column."""

    def select_lines(lines: Column) -> Column:
        return transform(
            "numbers", lambda line_no: struct(line_no, get(lines, line_no))
        )

    selected = inline(bind(split_lines(col("text")), select_lines)).alias(
        "line_no", "line"
    )
    lines = (
        _prefilter_documents(docs, line_keys)
        .join(_group_lines_by_document(line_keys), _TEXT_KEY)
        .select(*_TEXT_KEY, selected)
    )
    return lines.select("doc_id", _line_position(), "line")


def _verified(pairs: DataFrame, lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the later line's key for each pair whose exact similarity meets the threshold."""
    combined_text = explode(array(concat_ws(" ", "line", "earlier"))).alias("both")
    overlap = col("sizes") - F.size(_word_set(col("both")))
    return (
        pairs.join(lines.toDF(*_EARLIER_LINE_KEY, "earlier"), _EARLIER_LINE_KEY)
        .join(lines, _LINE_KEY)
        .select(*_LINE_KEY, "sizes", combined_text)
        .filter(_meets_similarity_threshold(overlap, col("sizes"), threshold))
        .select(*_LINE_KEY)
        .distinct()
    )


def _find_duplicate_lines(
    docs: DataFrame, threshold: Fraction, crowd: int
) -> DataFrame:
    """Return the keys of non-blank lines that are exact or near duplicates of an earlier line."""
    docs = repartition_small_input(
        select_id_and_text(docs).filter("doc_id IS NOT NULL")
    ).select("*", _version())
    spark = docs.sparkSession
    with default_settings(spark, _NO_DICTIONARY_SETTINGS), stored_steps(
        spark, "lines"
    ) as materialize:
        distinct_lines, exact_duplicates = _split_exact_duplicates(
            docs, threshold, materialize
        )
        regular_postings, hot_postings = _build_postings(
            distinct_lines, threshold, crowd, materialize
        )
        pairs = materialize(_find_regular_candidates(regular_postings, threshold))
        line_keys = (
            pairs.select(_LINE_KEY)
            .union(pairs.select(_EARLIER_LINE_KEY))
            .union(hot_postings.select(_LINE_KEY))
        )
        lines = materialize(_fetch_lines(docs, line_keys))
        # Nearly all candidates are true matches, so verifying one pair per line resolves most lines.
        matches = [
            materialize(_verified(pairs.dropDuplicates(_LINE_KEY), lines, threshold))
        ]
        pairs = pairs.join(matches[0], _LINE_KEY, "left_anti")
        matches.append(materialize(_verified(pairs, lines, threshold)))

        waves = sorted(
            wave for (wave,) in hot_postings.select("wave").distinct().collect()
        )
        if waves:
            lines = materialize(lines.join(hot_postings, _LINE_KEY, "left_semi"))
        for wave in waves:
            unmatched = hot_postings.join(union_all(matches), _LINE_KEY, "left_anti")
            pairs = _find_wave_candidates(
                unmatched, hot_postings.filter(col("wave") == wave), threshold
            )
            matches.append(materialize(_verified(pairs, lines, threshold)))
        return scratch.materialize(
            union_all([exact_duplicates, *matches]), "repeated_lines"
        )


def deduplicate_lines(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    report_as: str | None = None,
    crowd: int = HOT_TOKEN_THRESHOLD,
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from `text`, keeping all rows and columns.

    `report_as` names an extra column holding the zero-based numbers of the removed lines. Blank
    lines are kept, null text stays null, and a text with every line removed becomes empty.
    Duplicate rows are treated as one document and get the same result. Rows with a null id pass
    through unchanged. `crowd` is the hot-token threshold and affects only performance.
    """
    rational_threshold = Fraction(threshold).limit_denominator(10_000)
    if not 0 < rational_threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    duplicates = _find_duplicate_lines(docs, rational_threshold, crowd)

    text = col("row.text")
    duplicate_line_nos = col("numbers")

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), F.size(lines) - 1), duplicate_line_nos
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    cleaned_text = when(duplicate_line_nos.isNull(), text).otherwise(
        bind(split_lines(text), rebuild_text)
    )
    removed_line_nos = coalesce(sort_array(duplicate_line_nos), array())
    return (
        docs.select("doc_id", _version(), struct("*").alias("row"))
        .join(_group_lines_by_document(duplicates), _TEXT_KEY, "left")
        .withColumn("row", col("row").withField("text", cleaned_text))
        .select("row.*", *([removed_line_nos.alias(report_as)] if report_as else []))
    )
