"""Token counts, record files and packing against the tokenizers library itself."""

from __future__ import annotations

import io
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlake.llm.encoding import TextEncoder
from marketlake.llm.packing import packed_documents, plan_sequences
from marketlake.llm.record_files import frame, masked_crc32c, read_records, read_token_files, write_token_files
from marketlake.llm.token_counts import token_counts

# Made-up texts: null, empty, white space, special strings, other scripts, one very long word and text.
TEXTS = [
    None, "", " ", "a  b", "\n\n x \n y", "<|endoftext|>  a  <|endoftext|>", "don't can't 's", "12.5% ($3) é,",
    "Ελληνικά 中文 🙂", "x" * 3000, "one two three. " * 2000, "same text", "same text",
]
SCHEMA = "doc_id long, text string, n_tokens string"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def truth(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(TEXTS)], SCHEMA)


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_word_encoding_equals_the_library_on_all_characters(tokenizer_file):
    encoder = TextEncoder(tokenizer_file)
    points = [chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(points), 20_000):
        text = "".join(f"a{c}b {c}  {c} x{c}, \n{c}y" for c in points[i : i + 20_000])
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(ids, "<u4").tobytes()


def test_counts(spark, documents, truth, tokenizer_file):
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(spark, documents, tokenizer_file).collect()}
    assert found == {i: (len((t or "").encode()), len(ids)) for i, (t, ids) in enumerate(zip(TEXTS, truth))}
    twice = token_counts(spark, documents.union(documents), tokenizer_file)
    assert twice.count() == 2 * len(TEXTS)
    assert token_counts(spark, documents.limit(0), tokenizer_file).count() == 0


def test_checksum_and_records():
    def slowly(data):
        state = 0xFFFFFFFF
        for byte in data:
            state ^= byte
            for _ in range(8):
                state = (state >> 1) ^ (0x82F63B78 if state & 1 else 0)
        state ^= 0xFFFFFFFF
        return (((state >> 15) | (state << 17 & 0xFFFFFFFF)) + 0xA282EAD8) & 0xFFFFFFFF

    records = [random.Random(n).randbytes(n) for n in (0, 1, 2, 3, 4, 9, 511, 512, 513, 2000)]
    assert masked_crc32c(records).tolist() == [slowly(r) for r in records]
    data = b"".join(frame(records))
    assert read_records(io.BytesIO(data), len(records)) == records
    damaged = data[:-6] + bytes([data[-6] ^ 1]) + data[-5:]
    with pytest.raises(ValueError):
        read_records(io.BytesIO(damaged), len(records))


def test_files_round_trip(spark, documents, truth, tokenizer_file, tmp_path):
    folder = str(tmp_path / "tokens")
    files = write_token_files(spark, documents.orderBy("text"), tokenizer_file, folder)
    start = 0
    rows = read_token_files(files, folder).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    for row, ids in zip(rows, truth):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) + 1, crc([*ids, 0]))
        start += row.n_tokens
    none = write_token_files(spark, documents.limit(0), tokenizer_file, folder)
    assert read_token_files(none, folder).count() == 0


def test_packing(spark, documents, truth, tokenizer_file):
    pieces = packed_documents(spark, documents, tokenizer_file).toPandas()
    for row in pieces.itertuples():
        assert crc([*truth[row.doc_id], 0][row.start : row.start + row.length]) == row.ids_crc32
    assert pieces.groupby("doc_id")["length"].sum().to_dict() == {i: len(ids) + 1 for i, ids in enumerate(truth)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert (sequence["offset"] == ends - sequence["length"]).all() and ends.iloc[-1] <= 2048
    assert packed_documents(spark, documents.limit(0), tokenizer_file).count() == 0


def test_plan_uses_every_piece_once_and_few_sequences():
    for seed in range(300):
        rnd = random.Random(seed)
        capacity = rnd.choice([1, 2, 7, 30, 100])
        lengths = Counter(rnd.randint(1, capacity) for _ in range(rnd.randint(0, 200)))
        plan, used = plan_sequences(lengths, capacity), Counter()
        for count, run in plan:
            assert sum(length * each for length, each in run) <= capacity
            for length, each in run:
                used[length] += count * each
        assert used == lengths
        least = sum(length * n for length, n in lengths.items()) / capacity
        large = sum(n for length, n in lengths.items() if 2 * length > capacity)
        assert sum(count for count, _ in plan) <= 1.25 * max(least, large) + 1
