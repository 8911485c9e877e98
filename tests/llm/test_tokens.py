"""Exact round-trip tests for encoding, bit-packed token files and separator scanning."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_by_key
from tests.llm.samples import create_documents_df, random_words
from watchmill.llm import queries, tokenizer
from watchmill.llm.bit_packing import (
    ShardReader,
    ShardWriter,
    TokenDataset,
    pack_ids,
    unpack_ids,
)
from watchmill.llm.token_counts import count_tokens

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "\u1680",
    "\0",
]
TEXT_FRAGMENTS += [
    "'s",
    "'",
    "ll",
    "the",
    "Été",
    "à",
    "ß",
    "12",
    "…",
    "😀",
    "字",
    ".",
    "_",
    "\r\n",
]


@pytest.fixture(scope="module")
def plain() -> Tokenizer:
    return Tokenizer.from_file(queries.resolve_tokenizer_path())


@pytest.mark.parametrize(
    ("name", "special_as_text"),
    [
        ("byte_bpe_50k.json", True),
        ("byte_bpe_50k.json", False),
        ("word_bpe_49k.json", True),
    ],
)
def test_encoder_matches_reference_tokenizer(monkeypatch, name, special_as_text):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_PIECES", 50)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = tokenizer.Encoder(tokenizer_json, special_as_text)
    reference = Tokenizer.from_str(tokenizer_json)
    reference.encode_special_tokens = special_as_text

    @settings(max_examples=200, deadline=None, database=None)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
        )
    )
    @example(["the end<|endoftext|>. Next"])
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
        assert actual == [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


def test_encoder_cache_has_low_memory_overhead(plain):
    encoder = tokenizer.Encoder(plain.to_str(), special_as_text=True)
    text = " ".join(map(str, range(50_000)))
    texts = pa.array([text])
    encoder.encode(pa.array(["warm up"]))
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(texts)
        python_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert python_bytes + pa.total_allocated_bytes() - arrow_bytes_before < 50 * 50_000
    assert (
        encoder.encode(texts)[0].tolist()
        == plain.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_lsb_first_and_round_trips(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 42), 2**bits - 1)
    packed = pack_ids(ids.astype(np.uint32), bits)
    expected = sum(int(value) << i * bits for i, value in enumerate(ids))
    assert packed == expected.to_bytes(6 * bits, "little")
    assert unpack_ids(packed, bits).tolist() == [*ids, 0, 0, 0, 0, 0]
    with pytest.raises(ValueError):
        pack_ids(np.array([2**bits]), bits)


def test_shard_reader_supports_arbitrary_ranges(tmp_path):
    uri = (tmp_path / "shard").as_uri()
    ids = np.arange(100, dtype=np.uint32) * 19
    writer = ShardWriter(uri, bits=11, block_ids=20)
    for chunk in np.split(ids, [3, 3, 71]):
        writer.append(chunk)
    writer.close()
    reader = ShardReader(uri)
    for start in range(101):
        for count in range(101 - start):
            assert np.array_equal(reader.read(start, count), ids[start : start + count])
    with pytest.raises(IndexError):
        reader.read(99, 2)


def test_token_dataset_round_trips_documents_in_sorted_order(cluster, plain, tmp_path):
    rng = random.Random(11)
    rows = [
        (doc_id, " ".join(random_words(rng, doc_id)))
        for doc_id in rng.sample(range(60), 60)
    ]
    rows += [(-1, None), (-2, ""), (7, "# tie"), (7, "# tie"), (None, "no id")]
    rows += [(2**40 + i, " ".join(["long"] * 450_000 * (i == 0))) for i in range(3)]
    dataset = TokenDataset(cluster, str(tmp_path / "with space"))
    vocabulary = tokenizer.Vocabulary(cluster, queries.resolve_tokenizer_path())
    dataset.write(
        create_documents_df(cluster, rows),
        vocabulary,
        end_id=2,
        block_ids=1000,
        shard_ids=100,
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1]))
    ids = [[*plain.encode(text or "").ids, 2] for _, text in rows]
    expected = list(
        zip([doc_id for doc_id, _ in rows], accumulate(map(len, ids), initial=0), ids)
    )
    actual = dataset.read().select("doc_id", "start", "ids").collect()
    assert sorted(map(tuple, actual), key=lambda row: row[1]) == expected
    filtered_index_df = dataset.index().filter("doc_id = -1")
    assert dataset.read(filtered_index_df, as_bytes=True).first().ids == b"\2\0\0\0"

    shards = [
        ShardReader(f"file:{path}") for path in sorted(tmp_path.glob("*/*.tokens"))
    ]
    assert {shard.bits for shard in shards} == {16}
    stream = np.concatenate([shard.read(0, shard.n_ids) for shard in shards])
    assert np.array_equal(stream, np.concatenate(ids))
    with pytest.raises(FileExistsError):
        dataset.write(create_documents_df(cluster, []), vocabulary, end_id=2)


def test_empty_input_writes_empty_token_dataset(spark, tmp_path):
    dataset = TokenDataset(spark, str(tmp_path))
    dataset.write(
        create_documents_df(spark, []),
        tokenizer.Vocabulary(spark, queries.resolve_tokenizer_path()),
        2,
    )
    assert dataset.read().collect() == []


def test_checksums_match_reference_tokenizer(spark, plain, given_folder):
    texts = collect_by_key(
        queries.table(spark, given_folder, "documents"), "doc_id", "text"
    )
    start, expected = 0, {}
    for doc_id, text in sorted(texts.items()):
        ids = np.array(
            [*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected[doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    checksums_df = queries.token_file_checksums(spark, given_folder)
    assert (
        collect_by_key(checksums_df, "doc_id", "start", "n_tokens", "ids_crc32")
        == expected
    )


@pytest.mark.parametrize(("id_type", "tail"), [("<u2", 0), (">u4", 23)])
def test_count_tokens_handles_documents_spanning_blocks_and_files(
    cluster, tmp_path, id_type, tail
):
    lengths = [0, 6, 7, 0, 0, 1, 500, *random.Random(12).choices(range(20), k=80)]
    # When adjacent, these IDs contain the separator's bytes at an unaligned offset.
    separator, filler_ids = 0x0101, [0x0100, 0x0001]
    stream = [
        value
        for length in lengths
        for value in [*np.resize(filler_ids, length), separator]
    ]
    for i, chunk in enumerate(
        np.split(np.array(stream + [5] * tail), [8, 8, 100, 200, 900])
    ):
        chunk.astype(id_type).tofile(tmp_path / f"part {i}.bin")

    lengths += [tail] if tail else []
    offsets = accumulate((length + 1 for length in lengths), initial=0)
    spans = enumerate(zip(offsets, lengths))
    expected = [(i, start, n, start < len(stream)) for i, (start, n) in spans]
    counts_df = count_tokens(cluster, str(tmp_path), separator, id_type, block_tokens=7)
    assert sorted(map(tuple, counts_df.collect())) == expected


def test_count_tokens_handles_empty_folder_and_rejects_truncated_file(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), separator=0).collect() == []
    (tmp_path / "torn.bin").write_bytes(bytes(3))
    with pytest.raises(ValueError, match="torn.bin"):
        count_tokens(spark, str(tmp_path), separator=0)
