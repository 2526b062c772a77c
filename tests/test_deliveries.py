"""Tests for batched, interrupted and multi-sheet ingestion, and the outputs published from it."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playloom.config import DatasetParams, Run
from playloom.plans import entities
from playloom.plans.dataset import publish_dataset
from playloom.plans.exports import export_vocabularies
from playloom.plans.features import (
    SHEET_KEYWORD_FEATURES,
    SHEET_NAMED_FEATURES,
    read_audio_from_sheet,
    read_songs_from_sheet,
)
from playloom.plans.validation import validate_track_sheet
from playloom.queries import ingest
from playloom.sources.deliveries import LOAD_BYTES_CONF
from playloom.sources.objects import read_objects
from playloom.sources.vocab_json import write_vocabulary_object
from tests.helpers import assert_rows, at, session, settings, table
from tests.raw_files import make_tar

RUN = Run(at(0))

folder_delivery_only = pytest.mark.parametrize("deliver", ["folder"], indirect=True)


@pytest.mark.parametrize("deliver", ["table"], indirect=True)
def test_catalog_ingests_archives_in_batches(spark, root, deliver):
    files = {
        f"{n}.tar.gz": make_tar([("users.idomaar", b"user\t1\t%d\t{}" % n)])
        for n in range(2)
    }
    with settings(spark, {LOAD_BYTES_CONF: 1}):
        entities.refresh_catalog(read_objects(spark, deliver(files)), root)
    assert entities.entity_catalog(root).notes() == {"deliveries": 2}
    assert_rows(
        entities.entity_catalog(root).read().select("ts", "line_count"), [(1, 2)]
    )


def test_vocabulary_json_concatenates_part_files_in_order(spark, root, many_partitions):
    entries = spark.range(5000).selectExpr(
        "hash(id) * 100000L + id AS raw_id", "5000 - id AS idx"
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 700}):
        assert write_vocabulary_object(entries, root / "a.json") == 5000
    assert Path(root.path, "a.json").read_text() == json.dumps(
        dict(entries.orderBy("idx").collect())
    )
    assert [path.name for path in Path(root.path).iterdir()] == ["a.json"]


def test_vocabulary_exports_round_trip_and_overwrite_per_version(spark, root):
    for version, tracks in (
        ("v1", [30, 10, 20]),
        ("v2", [5, 5, 5]),
        ("v2", [7, 19, 7]),
    ):
        plays = table(spark, "plays", session(1, 4, tracks))
        publish_dataset(
            plays,
            root,
            RUN,
            DatasetParams(min_item_support=1, min_user_sessions=1),
            version,
        )
        export_vocabularies(root, version, root)
    assert (
        Path(root.path, "datasets/v2/item2idx.json").read_text() == '{"7": 1, "19": 2}'
    )
    items = [
        ("v1", "item", 10, 1),
        ("v1", "item", 20, 2),
        ("v1", "item", 30, 3),
        ("v2", "item", 7, 1),
    ]
    users = [(version, "user", 4, 1) for version in ("v1", "v2")]
    assert_rows(
        ingest.read_vocab_json(spark, root.path),
        [*items, ("v2", "item", 19, 2), *users],
    )
    with pytest.raises(FileNotFoundError):
        export_vocabularies(root, "v3", root / "export")
    assert not (root / "export").exists()
