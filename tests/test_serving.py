import pytest
from pyspark.sql.functions import col, lit

from playloom.config import Run
from playloom.operators.staging import stage
from playloom.plans.serving import (
    ArtifactNotFound,
    VocabularyStore,
    merge_events,
    session_table,
)
from playloom.queries import feedback
from playloom.queries.feedback_sql import ACCEPTED_EVENTS
from playloom.sources.keyed_table import KeyedTable
from playloom.sources.tables import create_small_table
from tests.helpers import (
    assert_rows,
    at,
    data_dir,
    make_event,
    failing,
    run_sql,
    read_stored_rows,
    table,
)

RUN = Run(at(0))
OLD = "pretrain/2026-03-01/old/vocab.pkl"
NEW = "pretrain/2026-01-01/new/vocab.pkl"


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_normalized_posts_match_sql(spark, odd_dir, tables):
    input_dir = odd_dir if tables == "odd" else data_dir(tables)
    posts = feedback.normalize_feedback(spark, input_dir)
    expected = run_sql(
        f"WITH {ACCEPTED_EVENTS} SELECT * EXCLUDE (ingested_at) FROM events", input_dir
    )
    assert_rows(
        posts.filter("accepted AND reject_reason IS NULL").drop(
            "accepted", "reject_reason"
        ),
        expected,
    )
    all_seqs = {
        row["arrival_seq"] for row in read_stored_rows(input_dir, "feedback_posts")
    }
    rejected_seqs = all_seqs - {row["arrival_seq"] for row in expected}
    rejected = posts.filter(col("reject_reason").isNotNull()).drop("reject_reason")
    assert_rows(rejected, [(seq, False, *[None] * 7) for seq in rejected_seqs])


def test_vocabulary_reload_is_atomic(spark, root):
    vocabs = table(
        spark,
        "model_vocabs",
        [(OLD, at(0), 10, 1), (OLD, at(0), 11, 2), (NEW, at(1), 11, 1)],
    )
    store = VocabularyStore(root)
    old_entries = [("10", "1", OLD), ("11", "2", OLD)]
    assert store.current().version is None
    assert store.reload(vocabs, RUN, "old") == OLD
    with pytest.raises(ArtifactNotFound):
        store.reload(vocabs, RUN, "old", "2020-01-01")
    with failing("playloom.sources.keyed_table.LoadLog.record"):
        store.reload(vocabs, RUN)
    with pytest.raises(FileNotFoundError):
        store.serve_dataset("unfinished", RUN)
    assert_rows(store.read(), old_entries)
    assert store.reload(vocabs, RUN) == store.current().version == NEW
    assert_rows(store.read(), [("11", "1", NEW)])


def test_older_event_does_not_overwrite_newer_event(spark, root):
    sessions = session_table(root)
    for events in (
        [make_event(9, "a", [1], minute=50)],
        [make_event(2, "a", [1, 2, 3], minute=70), make_event(1, "a", minute=10)],
    ):
        merge_events(table(spark, "feedback_log", events), sessions)
    assert_rows(sessions.read(), [("a", 9, 1, [1], [1.0], at(10), at(70))])


def test_keyed_table_compacts_loads_and_ignores_truncated_log_record(spark, root):
    schema = "key string, value bigint"
    keyed_table = KeyedTable(root, schema, ["key"], max_loads=2)
    for rows in (
        [("a", 1), ("a", 1), ("b", 1)],
        [("b", 2), ("b", 3)],
        [("c", 4)],
        [("b", 5)],
    ):
        keyed_table.upsert(create_small_table(spark, rows, schema))
        assert len(keyed_table.live_loads()) <= 2
    with open(f"{root}/_loads/000000000005.json", "w") as log_file:
        log_file.write('{"load": 5, "li')
    assert_rows(keyed_table.read(), [("a", 1), ("a", 1), ("b", 5), ("c", 4)])
    keyed_table.upsert(create_small_table(spark, [("a", 6)], schema))
    assert_rows(keyed_table.read(where=col("key") < "c"), [("a", 6), ("b", 5)])


def test_small_upserts_do_not_rewrite_large_initial_load(spark, root):
    keyed_table = KeyedTable(root, "id bigint, value bigint", ["id"], max_loads=2)
    for value, num_keys in enumerate([100, 3, 2, 1]):
        keyed_table.upsert(spark.range(num_keys).withColumn("value", lit(value)))
    assert keyed_table.live_loads()[0] == 0 and len(keyed_table.live_loads()) == 2
    assert_rows(keyed_table.read(), [(key, max(3 - key, 0)) for key in range(100)])


def test_key_lookup_reads_only_matching_bucket(spark, root):
    keyed_table = KeyedTable(root, "id bigint, value bigint", ["id"], bucket_rows=100)
    key_df = stage(spark.range(7, 8))
    keyed_table.upsert(spark.range(800).withColumn("value", lit(0)))
    assert (
        len(keyed_table.rows_of(key_df).inputFiles()),
        len(keyed_table.read().inputFiles()),
    ) == (1, 8)
    keyed_table.upsert(spark.range(5, 9).withColumn("value", lit(1)))
    assert_rows(
        keyed_table.rows_of(stage(spark.range(8, 30))),
        [(n, int(n == 8)) for n in range(8, 30)],
    )


def test_write_refuses_to_overwrite_directory_with_unrelated_files(spark, root):
    (root / "notes.json").write_json({"mine": True})
    with pytest.raises(FileExistsError):
        root.write(spark.range(1))
    assert root.names() == ["notes.json"]
