"""Bit-packed token storage that uses the minimum bit width required by the vocabulary.

A token folder contains shards and a Parquet table, `index`, that maps each document to its shard
and offset. The index is written last and references only completed shards, so files from failed
tasks are never read. Shard layout (little-endian):

    header    magic "WMT1", bits per id (uint32), ids per block (uint32)
    blocks    ids packed least significant bit first, padded to a multiple of eight ids
    offsets   start offset of each block, then the end offset of the last (uint64 each)
    trailer   total number of ids (uint64)
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from watchmill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    split_batch_by_weight,
)
from watchmill.llm.cluster import (
    Batches,
    resolve_file_system,
    map_batches,
    stored_steps,
)
from watchmill.llm.text import select_id_and_text
from watchmill.llm.tokenizer import ID_TYPE, Vocabulary
from watchmill.operators.skew import number_rows
from watchmill.sources import files

IDS_PER_BLOCK = 1 << 16
IDS_PER_SHARD = 1 << 28

_MAGIC = b"WMT1"
_HEADER = struct.Struct("<4sII")
_TRAILER = struct.Struct("<Q")
_IDS_PER_BATCH = 1 << 20
_IDS_PER_READ = 1 << 21
_LOCATIONS_SCHEMA = "doc_id long, shard string, offset long, n_tokens long"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack each group of eight ids into `bits` bytes, vectorized across groups."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"the id {ids.max()} does not fit in {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((bits, len(groups)), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane].astype(np.uint64) << shift
        for byte in range((shift + bits + 7) // 8):
            packed[first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.T.tobytes()


def unpack_ids(packed: bytes, bits: int) -> np.ndarray:
    """Unpack the output of `pack_ids`. The result includes any padding ids."""
    n_groups = len(packed) // bits
    padded = packed + bytes(bits + 8)
    ids = np.empty((n_groups, 8), ID_TYPE)
    for lane in range(8):
        first_byte, shift = divmod(lane * bits, 8)
        lane_view = np.ndarray(n_groups, "<u8", padded, offset=first_byte, strides=bits)
        ids[:, lane] = lane_view >> shift & (1 << bits) - 1
    return ids.ravel()


class ShardWriter:
    """Sequential shard writer that buffers less than one block between appends."""

    def __init__(self, uri: str, bits: int, block_ids: int) -> None:
        file_system, path = resolve_file_system(uri)
        self._file = file_system.open_output_stream(path, compression=None)
        self._file.write(_HEADER.pack(_MAGIC, bits, block_ids))
        self._bits, self._block_ids = bits, block_ids
        self._offsets = [_HEADER.size]
        self._waiting = np.empty(0, ID_TYPE)
        self.n_ids = 0

    def append(self, ids: np.ndarray) -> None:
        """Append ids to the shard, flushing any full blocks."""
        self.n_ids += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        self._offsets.append(
            self._offsets[-1] + self._file.write(pack_ids(block, self._bits))
        )

    def close(self) -> None:
        """Flush the last block, write the offset table and trailer, and close the file."""
        if len(self._waiting):
            self._write_block()
        self._file.write(
            np.array(self._offsets, "<u8").tobytes() + _TRAILER.pack(self.n_ids)
        )
        self._file.close()


class ShardReader:
    """Random-access shard reader. Requires no Spark session, so data loaders can use it too."""

    def __init__(self, uri: str) -> None:
        file_system, path = resolve_file_system(uri)
        self._file = file_system.open_input_file(path)
        magic, self.bits, self._block_ids = _HEADER.unpack(
            self._file.read_at(_HEADER.size, 0)
        )
        if magic != _MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        trailer_offset = self._file.size() - _TRAILER.size
        (self.n_ids,) = _TRAILER.unpack(
            self._file.read_at(_TRAILER.size, trailer_offset)
        )
        table_bytes = 8 * (-(-self.n_ids // self._block_ids) + 1)
        if table_bytes > trailer_offset:
            raise ValueError(f"{uri} is cut off")
        offset_table = self._file.read_at(table_bytes, trailer_offset - table_bytes)
        self._offsets = np.frombuffer(offset_table, "<u8").tolist()
        self._latest = (-1, np.empty(0, ID_TYPE))

    def read(self, offset: int, count: int) -> np.ndarray:
        """Return `count` ids starting at `offset`, reading only the blocks that contain them."""
        if not 0 <= offset <= offset + count <= self.n_ids:
            raise IndexError(f"{count} ids from {offset} on, of {self.n_ids}")
        first_block, start = divmod(offset, self._block_ids)
        blocks = map(
            self._block, range(first_block, -(-(offset + count) // self._block_ids))
        )
        parts = [np.empty(0, ID_TYPE)]
        stop = start + count
        for block in blocks:
            parts.append(block[start:stop])
            start, stop = 0, stop - self._block_ids
        return np.concatenate(parts)

    def _block(self, block_index: int) -> np.ndarray:
        if self._latest[0] != block_index:
            start, stop = self._offsets[block_index : block_index + 2]
            ids = unpack_ids(self._file.read_at(stop - start, start), self.bits)
            self._latest = (block_index, ids[: self._block_ids])
        return self._latest[1]

    def close(self) -> None:
        """Close the underlying file."""
        self._file.close()


def _write_shards(
    batches: Batches,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    sizes: tuple[int, int],
) -> Batches:
    """Tokenize a partition into its own shards and yield each document's location."""
    block_ids, shard_ids = sizes
    bits = max(vocabulary.encoder().largest_id, end_id, 1).bit_length()
    encoded = vocabulary.encode_batches(batches, end_id)
    for index, first_batch in enumerate(encoded):
        name = f"part-{TaskContext.get().partitionId():07}-{index:05}-{uuid.uuid4().hex}.tokens"
        with closing(ShardWriter(files.join(folder, name), bits, block_ids)) as writer:
            for batch, ids, bounds in chain([first_batch], encoded):
                offsets = writer.n_ids + bounds[:-1]
                writer.append(ids)
                columns = [
                    batch["doc_id"],
                    pa.repeat(name, len(batch)),
                    offsets,
                    np.diff(bounds),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "shard", "offset", "n_tokens"]
                )
                if writer.n_ids >= shard_ids:
                    break


def _iter_token_ids(locations: pa.RecordBatch, folder: str) -> Iterator[np.ndarray]:
    rows = zip(
        *(locations[name].to_pylist() for name in ("shard", "offset", "n_tokens"))
    )
    for name, spans in groupby(rows, key=lambda row: row[0]):
        with closing(ShardReader(files.join(folder, name))) as reader:
            yield from (reader.read(offset, count) for _, offset, count in spans)


def _read_token_batches(batches: Batches, folder: str, as_bytes: bool) -> Batches:
    for batch in batches:
        for chunk in split_batch_by_weight(
            batch, batch["n_tokens"].to_numpy(), _IDS_PER_BATCH
        ):
            sequences = list(_iter_token_ids(chunk, folder))
            if as_bytes:
                ids = pa.array([seq.tobytes() for seq in sequences], pa.binary())
            else:
                offsets = lengths_to_offsets([len(seq) for seq in sequences])
                ids = to_list_array(np.concatenate(sequences).view(np.int32), offsets)
            yield chunk.append_column("ids", ids)


class TokenDataset:
    """A corpus of bit-packed token ids on a file system accessible to both Spark and Arrow."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self._index = files.join(self.folder, "index")

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        end_id: int,
        block_ids: int = IDS_PER_BLOCK,
        shard_ids: int = IDS_PER_SHARD,
    ) -> None:
        """Write each document's token ids, followed by `end_id`, in ascending doc_id order.

        Null or empty text is stored as just `end_id`. Duplicate rows are preserved. Ties on doc_id
        are broken by text, and null ids sort first. A folder can be written only once.
        """
        if files.exists(self.spark, self._index):
            raise FileExistsError(self._index)
        files.make_folder(self.spark, self.folder)
        partitioned = select_id_and_text(docs).repartitionByRange("doc_id")
        sorted_docs = partitioned.sortWithinPartitions("doc_id", "text")
        write_partition = partial(
            _write_shards,
            folder=self.folder,
            vocabulary=vocabulary,
            end_id=end_id,
            sizes=(block_ids, shard_ids),
        )
        with stored_steps(self.spark, "tokens") as materialize:
            locations = materialize(
                map_batches(sorted_docs, write_partition, _LOCATIONS_SCHEMA)
            )
            shards = locations.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
            shards = number_rows(shards, ["shard"], earlier_sum={"before": col("size")})
            start = (col("before") + col("offset")).alias("start")
            locations.join(shards, "shard").select(
                *locations.columns, start
            ).write.parquet(self._index)

    def index(self) -> DataFrame:
        """Return the index: doc_id, shard, offset (in the shard), n_tokens and start (global)."""
        return self.spark.read.schema(f"{_LOCATIONS_SCHEMA}, start long").parquet(
            self._index
        )

    def read(
        self, locations: DataFrame | None = None, as_bytes: bool = False
    ) -> DataFrame:
        """Add an `ids` column to the index, or to any DataFrame with shard, offset and n_tokens.

        The column is an array, or binary (little-endian 32-bit integers) if `as_bytes` is set.
        """
        locations = self.index() if locations is None else locations.drop("ids")
        # Rows are tiny until their ids are loaded, so Spark must not coalesce these partitions.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        bucket = expr(f"offset DIV {_IDS_PER_READ}")
        partitioned = locations.repartition(
            n_partitions, "shard", bucket
        ).sortWithinPartitions("shard", "offset")
        schema = (
            f"{locations.schema.toDDL()}, ids {'binary' if as_bytes else 'array<int>'}"
        )
        read_partition = partial(
            _read_token_batches, folder=self.folder, as_bytes=as_bytes
        )
        return map_batches(partitioned, read_partition, schema)
