"""Token ids in files of length-delimited binary records.

A record is framed as its length (64 bits), a checksum of the length, the ids and a
checksum of the ids; checksums are CRC-32C, rotated and offset so that a checksum
stored inside checked data stays meaningful. Beside each data file lies an index
(Parquet: doc_id, offset, length) from which a reader can fetch records in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.encoding import text_encoder
from marketlake.llm.texts import with_long_texts
from marketlake.runtime import cut_lineage, new_run_dir

END_ID = 0
CASTAGNOLI = 0x82F63B78  # CRC-32C's polynomial, lowest power in the highest bit
MASK_OFFSET = 0xA282EAD8  # added to a rotated checksum
BLOCK = 512  # bytes of each record that are checked in step with other records
RECORDS_AT_ONCE = 1000


@lru_cache(maxsize=1)
def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """The effect of two more bytes, and of BLOCK zero bytes on each byte of a state."""
    two_bytes = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        two_bytes = (two_bytes >> 1) ^ np.where(two_bytes & 1, np.uint32(CASTAGNOLI), np.uint32(0))
    state = (np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], dtype=np.uint32))
    for _ in range(BLOCK // 2):
        state = two_bytes[state & 0xFFFF] ^ (state >> 16)
    return two_bytes, state


def masked_crc32c(records: list[bytes]) -> np.ndarray:
    """Masked CRC-32C of each record, computed for all records together."""
    two_bytes, after_block = _crc_tables()
    lengths = np.array([len(r) for r in records], dtype=np.int64)
    blocks = np.maximum(1, -(-lengths // BLOCK))
    ends = np.cumsum(blocks)
    data = np.zeros(int(ends[-1]) * BLOCK if len(records) else 0, dtype=np.uint8)
    for record, end, length in zip(records, ends * BLOCK, lengths, strict=True):
        data[end - length : end] = np.frombuffer(record, dtype=np.uint8)
        data[end - length : min(end, end - length + 4)] ^= 0xFF  # the register starts with all bits set
    crc = np.zeros(len(data) // BLOCK, dtype=np.uint32)
    for pair in np.ascontiguousarray(data.view("<u2").reshape(-1, BLOCK // 2).T):
        crc = two_bytes[(crc ^ pair) & 0xFFFF] ^ (crc >> 16)
    total = np.zeros(len(records), dtype=np.uint32)
    for step in range(int(blocks.max(initial=0))):
        at = np.flatnonzero(blocks > step)
        old = total[at]
        moved = (
            after_block[0][old & 255]
            ^ after_block[1][(old >> 8) & 255]
            ^ after_block[2][(old >> 16) & 255]
            ^ after_block[3][old >> 24]
        )
        total[at] = moved ^ crc[(ends - blocks)[at] + step]
    short = np.minimum(lengths, 4).astype(np.uint64) * np.uint64(8)
    total ^= (np.uint64(0xFFFFFFFF) >> short).astype(np.uint32)
    total = ~total
    return ((total >> 15) | (total << 17)) + np.uint32(MASK_OFFSET)


def frame(records: list[bytes]) -> list[bytes]:
    """Each record with its length and both checksums."""
    heads = [struct.pack("<Q", len(r)) for r in records]
    return [
        head + struct.pack("<I", a) + record + struct.pack("<I", b)
        for head, a, record, b in zip(
            heads, masked_crc32c(heads).tolist(), records, masked_crc32c(records).tolist(), strict=True
        )
    ]


def read_records(stream, count: int) -> list[bytes]:
    """The next ``count`` records of an open data file; damaged ones raise ValueError."""
    heads, head_sums, records, sums = [], [], [], []
    for _ in range(count):
        head = stream.read(12)
        heads.append(head[:8])
        head_sums.append(struct.unpack("<I", head[8:])[0])
        size = struct.unpack("<Q", head[:8])[0]
        body = stream.read(size + 4)
        records.append(body[:size])
        sums.append(struct.unpack("<I", body[size:])[0])
    if masked_crc32c(heads).tolist() != head_sums or masked_crc32c(records).tolist() != sums:
        raise ValueError("a record does not match its checksum")
    return records


def write_token_files(
    spark: SparkSession, documents: DataFrame, tokenizer_file: str, folder: str | None = None
) -> DataFrame:
    """Write ``documents (doc_id, text)`` in ascending doc_id order; return the list of files.

    Each document is encoded whole and ends with id 0; a null or empty text is that
    one id. Null doc_ids come first; rows with equal doc_ids are all written, in any
    order. Ids take 16 bits where the vocabulary allows it, else 32. The files lie in
    ``folder``, which all executors must share (by default a new one under the
    session's shared folder). Returned per file: ``shard, path, records, tokens,
    id_bytes``. A task that runs twice leaves a second file that the list leaves out.
    """
    folder = folder or new_run_dir(spark, "tokens")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_file)
        id_type = np.dtype("<u2" if encoder.vocabulary_size <= 1 << 16 else "<u4")
        shard = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path = f"{root}/tokens-{shard:05d}-{uuid.uuid4().hex[:8]}"
        ids, sizes, stream = [], [], None
        for batch in batches:
            stream = stream or store.open_output_stream(path + ".records", compression=None)
            for start in range(0, len(batch), RECORDS_AT_ONCE):
                part = batch.iloc[start : start + RECORDS_AT_ONCE]
                records = [
                    np.append(np.frombuffer(encoder.encode(text), "<u4"), END_ID).astype(id_type).tobytes()
                    for text in part["text"]
                ]
                framed = frame(records)
                stream.write(b"".join(framed))
                ids.extend(part["doc_id"])
                sizes.extend(map(len, framed))
        if stream is None:
            return
        stream.close()
        ends = np.cumsum(sizes)
        index = pa.table({"doc_id": pa.array(ids, from_pandas=True), "offset": ends - sizes, "length": sizes})
        pq.write_table(index, path + ".index", filesystem=store)
        tokens = (int(ends[-1]) - 16 * len(sizes)) // id_type.itemsize if sizes else 0
        yield pd.DataFrame(
            [(shard, path, len(sizes), tokens, id_type.itemsize)],
            columns=["shard", "path", "records", "tokens", "id_bytes"],
        )

    ordered = (
        with_long_texts(documents).select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    files = ordered.mapInPandas(
        write, "shard int, path string, records long, tokens long, id_bytes int"
    )
    return cut_lineage(spark, files, "files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document ``doc_id, start, n_tokens, ids_crc32``, read back from the files.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the CRC-32 of
    its ids as little-endian 32-bit integers. Damaged records raise an error.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.itertuples():
                ids = pq.read_table(file.path + ".index", filesystem=store)["doc_id"].to_pandas()
                start = int(file.before)
                with store.open_input_stream(file.path + ".records", compression=None, buffer_size=1 << 20) as stream:
                    for at in range(0, file.records, RECORDS_AT_ONCE):
                        part = ids.iloc[at : at + RECORDS_AT_ONCE]
                        records = read_records(stream, len(part))
                        lengths = np.array([len(r) // file.id_bytes for r in records], dtype=np.int64)
                        ends = start + np.cumsum(lengths)
                        sums = [
                            zlib.crc32(np.frombuffer(r, f"<u{file.id_bytes}").astype("<u4").tobytes())
                            for r in records
                        ]
                        yield pd.DataFrame(
                            {"doc_id": part.array, "start": ends - lengths, "n_tokens": lengths, "ids_crc32": sums}
                        )
                        start = int(ends[-1])

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return placed.repartition(max(1, files.count())).mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
