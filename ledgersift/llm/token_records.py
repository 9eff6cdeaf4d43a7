"""Token id storage in files of length-delimited records, with an offset index for random access.

A folder contains ``records/part-<shard>.rec`` and the Parquet table ``index``. All numbers are little-endian:

    record  = payload length (8 bytes), length checksum (4), payload, payload checksum (4)
    payload = doc_id (8 bytes), doc_id presence flag (1), bytes per token id (1: two or four), token ids

Checksums are masked CRC-32s: rotated right by 15 bits, then offset by a constant. Without the mask, data that ends in
its own CRC always has the same CRC, and a run of zeros could be mistaken for an empty payload.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgersift.llm.batches import sizes_to_offsets, slice_by_size, split_text_batches
from ledgersift.llm.shards import SHARD_BYTES, build_sorted_shards
from ledgersift.llm.tokens import ID_TYPE, WordEncoder, broadcast_encoder
from ledgersift.sources import filesystem
from ledgersift.sources.workspace import materialize, short_lived_tables

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_HEADER_FORMAT = "<q?B"
_CRC_MASK_DELTA = 0xA282EAD8
_SLICE_BYTES = 8 << 20
_BYTES_PER_READER = 64 << 20


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one document as a length-delimited record with checksums."""
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    payload = (
        struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, width)
        + ids.astype(f"<u{width}").tobytes()
    )
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return length + _masked_crc(length) + payload + _masked_crc(payload)


def decode_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Validate a record's length and both checksums, then return its document id and token ids."""
    payload_start = _LENGTH_BYTES + _CHECKSUM_BYTES
    length = record[:_LENGTH_BYTES]
    payload = record[payload_start:-_CHECKSUM_BYTES]
    if record[_LENGTH_BYTES:payload_start] != _masked_crc(length) or length != len(
        payload
    ).to_bytes(_LENGTH_BYTES, "little"):
        raise CorruptRecordError(
            "a record's length is damaged, or the record is cut short"
        )
    if record[-_CHECKSUM_BYTES:] != _masked_crc(payload):
        raise CorruptRecordError("a record's payload is damaged")
    doc_id, has_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_HEADER_FORMAT))
    return doc_id if has_id else None, ids.astype(ID_TYPE)


class TokenRecords:
    """Reader and writer for a folder of records, which all executors must reach through both Spark and PyArrow."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._records_uri = re.sub(
            "^s3[an]:", "s3:", filesystem.qualify_path(spark, f"{folder}/records")
        )

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int = 1,
        shard_bytes: int = SHARD_BYTES,
    ) -> None:
        """Write one record per row, in ascending ``doc_id`` order. The folder must not already exist.

        Files are renamed into place only when complete, task retries write identical bytes, and the index is written
        last. Null or empty texts encode to just ``end_id``, and long texts are not split. Null ids sort first; rows
        with duplicate ids each get a record, ordered by text. Other columns are ignored. Empty input gives an empty
        index.
        """
        if filesystem.exists(self.spark, self.folder):
            raise FileExistsError(f"{self.folder} exists already")
        get_encoder = broadcast_encoder(self.spark, tokenizer_path, end_id)
        uri = self._records_uri

        def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, shard_batches in groupby(
                filter(len, batches), lambda batch: batch["shard"][0].as_py()
            ):
                yield from _write_shard(uri, shard, shard_batches, get_encoder())

        index_schema = (
            "doc_id long, shard int, offset long, size long, start long, n_tokens long"
        )
        with short_lived_tables(self.spark):
            entries = materialize(
                build_sorted_shards(docs, shard_bytes).mapInArrow(
                    write_shards, index_schema
                )
            )
            # The unpartitioned window is safe: there is one row per shard, and at most MAX_SHARDS shards.
            prior_shards = Window.orderBy("shard").rowsBetween(
                Window.unboundedPreceding, -1
            )
            shard_offsets = entries.groupBy("shard").agg(
                F.zeroifnull(F.sum(F.sum("n_tokens")).over(prior_shards)).alias("shift")
            )
            index = entries.join(F.broadcast(shard_offsets), "shard").withColumn(
                "start", F.expr("start + shift")
            )
            index.select(entries.columns).write.parquet(f"{self.folder}/index")

    def index(self) -> DataFrame:
        """Read the index, which has one row per record.

        Columns: ``doc_id``, ``shard``, byte ``offset`` and ``size``, ``start`` (global token offset) and ``n_tokens``.
        """
        return self.spark.read.parquet(f"{self.folder}/index")

    def read(self, shuffle_seed: int | None = None) -> DataFrame:
        """Read all records through ``fetch``, in write order or shuffled. Only the index needs to be sorted."""
        index = self.index()
        sort_key = (
            F.col("start")
            if shuffle_seed is None
            else F.xxhash64(F.lit(shuffle_seed), "start")
        )
        total_bytes = index.agg(F.zeroifnull(F.sum("size"))).first()[0]
        num_partitions = max(
            total_bytes // _BYTES_PER_READER + 1,
            self.spark.sparkContext.defaultParallelism,
        )
        return self.fetch(
            index.repartitionByRange(num_partitions, sort_key).sortWithinPartitions(
                sort_key
            )
        )

    def fetch(self, entries: DataFrame) -> DataFrame:
        """Read the records for the given index entries, preserving their order.

        Columns: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (32-bit little-endian).
        """
        uri = self._records_uri

        def read_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in slice_by_size(batch["size"].to_numpy(), _SLICE_BYTES):
                    yield _read_records(uri, batch[row_slice])

        locations = entries.select("shard", "offset", "size", "start")
        return locations.mapInArrow(
            read_entries, "doc_id long, start long, n_tokens long, ids binary"
        )


def _masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/part-{shard:06d}.rec"


def _write_shard(
    uri: str, shard: int, batches: Iterable[pa.RecordBatch], encoder: WordEncoder
) -> Iterator[pa.RecordBatch]:
    """Write one shard file and yield its index entries, with ``start`` relative to the shard's first token."""
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
    token_count = 0
    with fs.open_output_stream(temp_path) as file:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            encoded = encoder.encode(batch["text"])
            records = list(
                map(
                    frame,
                    batch["doc_id"].to_pylist(),
                    np.split(encoded.ids, encoded.doc_ends[:-1]),
                )
            )
            byte_offsets = file.tell() + sizes_to_offsets(
                [len(record) for record in records]
            )
            token_offsets = token_count + np.concatenate([[0], encoded.doc_ends])
            file.write(b"".join(records))
            token_count = token_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "offset": byte_offsets[:-1],
                    "size": np.diff(byte_offsets),
                    "start": token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                }
            )
    fs.move(temp_path, _shard_path(folder, shard))


def _read_records(uri: str, entries: pa.RecordBatch) -> pa.RecordBatch:
    """Read each entry's record by offset, opening each shard file only once."""
    fs, folder = FileSystem.from_uri(uri)
    locations = list(
        zip(*[entries[name].to_pylist() for name in ("shard", "offset", "size")])
    )
    records = {}
    for shard, shard_locations in groupby(
        sorted(locations), lambda location: location[0]
    ):
        with fs.open_input_file(_shard_path(folder, shard)) as file:
            records.update(
                {
                    (shard, offset, size): decode_record(file.read_at(size, offset))
                    for _, offset, size in shard_locations
                }
            )
    doc_ids, ids = zip(*map(records.get, locations))
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": entries["start"],
            "n_tokens": pa.array(map(len, ids), pa.int64()),
            "ids": pa.array([token_ids.tobytes() for token_ids in ids], pa.binary()),
        }
    )
