import zlib
from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from playloom.llm.queries import shuffled_shards
from playloom.llm.sharding import fisher_yates, write_shards
from tests.helpers import (
    assert_rows,
    data_dir,
    collect_dicts,
    read_stored_rows,
    collect_sorted_tuples,
)
from tests.llm.samples import documents, edge_case_rows, with_conflicting_columns


def assert_balanced(rows, n_shards):
    counts = Counter(row["shard"] for row in rows)
    assert max(counts.values()) - min(counts[shard] for shard in range(n_shards)) <= 1
    assert sorted((row["shard"], row["slot"]) for row in rows) == [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]


def test_every_permutation_is_equally_likely():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(24_000))
    assert set(counts) == set(permutations(range(4)))
    assert 880 < min(counts.values()) and max(counts.values()) < 1120


def test_query_writes_every_document_exactly_once(spark):
    rows = collect_dicts(shuffled_shards(spark, data_dir("sf0.001")))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_stored_rows(data_dir("sf0.001"), "documents")
    }
    assert sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows) == [
        (doc_id, len(text) + 8, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert_balanced(rows, 24)


def test_order_is_shuffled_and_deterministic_per_seed(spark, root, monkeypatch):
    docs = documents(
        spark, [(n, "copy" if n % 3 == 0 else str(n)) for n in range(3000)]
    )
    baseline = write_shards(docs, root / "first", 5, bucket_bytes=20_000)
    rows = sorted(collect_dicts(baseline), key=lambda row: (row["shard"], row["slot"]))
    assert abs(np.corrcoef([row["doc_id"] for row in rows], range(3000))[0, 1]) < 0.06
    assert all(
        160 < count < 240
        for count in Counter(r["shard"] for r in rows if r["text"] == "copy").values()
    )
    files = sorted(Path(root.path, "first/shard=1").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(600))

    monkeypatch.setattr("playloom.llm.sharding.MAX_TASKS", 3)
    assert_rows(
        write_shards(docs.repartition(7), root / "again", 5, bucket_bytes=20_000),
        collect_sorted_tuples(baseline),
    )
    assert collect_sorted_tuples(
        write_shards(docs, root / "other", 5, seed=1, bucket_bytes=20_000)
    ) != collect_sorted_tuples(baseline)


def test_preserves_edge_case_rows_and_extra_columns(spark, root):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    sharded = write_shards(docs.withColumn("slot", docs.lang), root, 4)
    assert_rows(sharded.drop("shard", "slot"), collect_sorted_tuples(docs))
    assert_balanced(collect_dicts(sharded), 4)


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(spark, root):
    assert write_shards(documents(spark, []), root, 3).count() == 0
    with pytest.raises(Exception, match="already exists"):
        write_shards(documents(spark, [(1, "a")]), root, 3)


@pytest.mark.parametrize("seed", [0, 7])
def test_order_matches_reference_two_pass_shuffle(spark, root, seed):
    ids = range(-50, 453)
    n_shards = 7
    buckets = defaultdict(list)
    for doc_id in ids:
        # Spark chains the hash across its arguments, starting from seed 42.
        state = xxhash.xxh64_intdigest(seed.to_bytes(4, "little"), 42)
        doc_hash = int.from_bytes(
            xxhash.xxh64_digest(doc_id.to_bytes(8, "little", signed=True), state),
            "big",
            signed=True,
        )
        buckets[doc_hash % n_shards].append((doc_hash, doc_id))
    expected = []
    for bucket_id, bucket in sorted(buckets.items()):
        rng = np.random.default_rng([seed, bucket_id])
        bucket.sort()
        for i in range(len(bucket)):
            j = rng.integers(i, len(bucket))
            bucket[i], bucket[j] = bucket[j], bucket[i]
        expected += [doc_id for _, doc_id in bucket]
    sharded = write_shards(
        documents(spark, [(doc_id, "text") for doc_id in ids]), root, n_shards, seed
    )
    assert [
        doc_id
        for *_, doc_id in collect_sorted_tuples(
            sharded.select("shard", "slot", "doc_id")
        )
    ] == expected
