import io
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from playloom.llm.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from playloom.llm.queries import token_file_digests
from playloom.llm.token_files import read_token_files, write_token_files
from playloom.llm.tokenizing import Encoder
from tests.helpers import assert_rows, data_dir, read_stored_rows
from tests.llm.samples import (
    documents,
    edge_case_rows,
    tokenizer_file,
    with_conflicting_columns,
)


def reference_encode(rows, tokenizer_name, eos_id):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
        )
        yield doc_id, offset, len(ids), ids.tobytes()
        offset += len(ids)


def serialize_token_ids(ids, layout):
    writer = PlaneWriter(stream := io.BytesIO(), layout)
    for chunk in np.array_split(ids, 3):
        writer.add([len(chunk)], [len(chunk)], chunk)
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bits", [1, 16, 17, 32])
@pytest.mark.parametrize("count", [0, 64, 1001])
def test_any_range_of_token_ids_round_trips(plane_bits, id_bits, count):
    rng = np.random.default_rng(count)
    ids = rng.integers(2**id_bits, size=count, dtype=np.uint32)
    reader = PlaneReader(
        io.BytesIO(serialize_token_ids(ids, PlaneLayout(64, id_bits, plane_bits)))
    )
    for start, stop in [
        (0, count),
        *np.sort(rng.integers(count + 1, size=(20, 2))).tolist(),
    ]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_planes_compress_better_than_interleaved_ids():
    ids = np.minimum(np.random.default_rng(0).zipf(1.2, 200_000), 100_000).astype("<u4")
    assert len(serialize_token_ids(ids, PlaneLayout(id_bits=17))) < 0.9 * len(
        zstandard.compress(ids.tobytes(), 3)
    )


def test_rejects_corrupt_files_and_oversized_ids():
    # The files are deliberately truncated or corrupted.
    file_bytes = serialize_token_ids(np.arange(500, dtype=np.uint32), PlaneLayout())
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(io.BytesIO(file_bytes[:-1]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(io.BytesIO(file_bytes[:40] + b"\xff" + file_bytes[41:])).read(
            0, 500
        )
    with pytest.raises(ValueError, match="16 bits"):
        serialize_token_ids(np.array([70_000] * 3, np.uint32), PlaneLayout())


@pytest.mark.parametrize("cache_bytes", [0, 50_000, 1 << 20])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, cache_bytes):
    monkeypatch.setattr("playloom.llm.tokenizing._CACHE_BYTES", cache_bytes)
    rng = np.random.default_rng(0)
    tokenizer_json = tokenizer_file("word_bpe_49k.json").read_text()
    parts = [
        *" \t\n\x0b\x0c\r\x1c\x85  ́aeEΣİß'.7🎵한",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    word_encoder = Encoder(tokenizer_json, by_word=True)
    text_encoder = Encoder(tokenizer_json)
    for size in (0, 3, 40, 40):
        texts = ["".join(rng.choice(parts, size)).encode() for _ in range(300)]
        assert all(
            map(np.array_equal, word_encoder.encode(texts), text_encoder.encode(texts))
        )


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Encoder(tokenizer_file("byte_bpe_50k.json").read_text(), by_word=True)


def test_query_matches_reference_encoding(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(data_dir("sf0.01"), "documents")
    ]
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in reference_encode(rows, "word_bpe_49k.json", 1)
    ]
    assert_rows(token_file_digests(spark, data_dir("sf0.01")), expected)


@pytest.mark.parametrize(
    "name, by_word, plane_bits",
    [("word_bpe_49k.json", True, 8), ("byte_bpe_50k.json", False, 1)],
)
def test_edge_case_rows_round_trip_across_multiple_files(
    spark, root, name, by_word, plane_bits
):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    manifest = write_token_files(
        docs, root, tokenizer_file(name), 70_000, by_word, plane_bits, 999, 200_000
    )
    assert len(manifest["files"]) > 1
    assert_rows(
        read_token_files(root),
        reference_encode([row[:2] for row in edge_case_rows()], name, 70_000),
    )


def test_hot_key_and_duplicate_rows_are_distributed_across_files(spark, root):
    rows = [(None, f"text {n:04d}") for n in range(1200)] + [(5, "text 0000")] * 1200
    docs = documents(spark, rows).repartition(12)
    manifest = write_token_files(
        docs, root, tokenizer_file("word_bpe_49k.json"), 1, text_bytes_per_file=10_000
    )
    assert (
        max(file["n_tokens"] for file in manifest["files"]) < manifest["n_tokens"] / 4
    )
    assert_rows(read_token_files(root), reference_encode(rows, "word_bpe_49k.json", 1))


def test_empty_input_writes_no_token_files_and_overwrite_is_rejected(spark, root):
    args = documents(spark, []), root, tokenizer_file("word_bpe_49k.json"), 1
    with pytest.raises(FileNotFoundError):
        read_token_files(root)
    assert write_token_files(*args)["files"] == []
    assert read_token_files(root).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(*args)
