import json

import pytest

from playloom.cli import EXIT_ALERT, EXIT_FAILED, main
from playloom.plans.serving import VocabularyStore
from playloom.streaming.model_inputs import ModelInputsJob
from playloom.streaming.session_state import SessionStateJob
from tests.helpers import assert_rows, at, data_dir, make_event, table
from tests.raw_files import parquet, make_tar, make_zip


@pytest.fixture
def run(spark, root, capsys, monkeypatch):
    monkeypatch.setattr("playloom.cli.build_session", lambda: spark)

    def run_cli(*args, exit_code=0):
        assert main([*args, "--output", root.path]) == exit_code
        return json.loads(capsys.readouterr().out or "null")

    return run_cli


def inbox(spark, folder, table_name, rows):
    table(spark, table_name, rows).write.parquet(str(folder / table_name))
    return str(folder / table_name)


def test_build_train_and_monitor(spark, run, tmp_path):
    log_path = inbox(spark, tmp_path, "feedback_log", [make_event(1, tracks=[1])])
    run("monitor", "--input", log_path, exit_code=EXIT_FAILED)
    options = ["--version", "v1", "--min-item-support", "2", "--until-stable"]
    manifest = run("dataset", "--input", data_dir("sf0.001"), *options)
    assert (
        manifest["params"]["min_item_support"],
        manifest["params"]["max_passes"],
    ) == (2, None)
    assert run("train", "next_track")["model"].endswith("models/v1/next_track")
    assert len(run("baselines", "--input", data_dir("sf0.001"))["scores"]) == 6
    assert list(run("export-vocabs").values()) == [
        manifest["stats"]["num_items"],
        manifest["stats"]["num_users"],
    ]
    (metrics,) = run(
        "monitor", "--input", log_path, "--version", "v1", exit_code=EXIT_ALERT
    )["metrics"]
    assert metrics["baseline_length"] == manifest["baseline"]["length"] > 1


@pytest.mark.parametrize("deliver", ["folder"], indirect=True)
def test_builds_and_serves_vocabulary_from_session_chunks(run, root, deliver):
    tracks = [{"type": "track", "id": track} for track in (30, 10, 20)]
    relations = [
        json.dumps({"subjects": [{"type": "user", "id": 1}], "objects": tracks})
    ] * 3
    chunks = {
        "a": parquet(id=[1, 2, 3], timestamp=[1, 2, 3], relations=relations),
        "b": parquet(
            relations=relations,
            timestamp=[4.0, 5.0, 6.5],
            id=[4.0, 5.0, 6.0],
            numtracks=["3", "n/a", "3"],
        ),
        "empty": b"",
    }
    folder = deliver(
        {f"processed/chunks/sessions/{name}": data for name, data in chunks.items()}
    )
    manifest = run("dataset", "--input", folder, "--from-chunks", "--version", "v1")
    assert (
        manifest["stats"]["train_sequences"],
        manifest["stats"]["test_sequences"],
    ) == (4, 1)
    assert manifest["rejected_sessions"] == {"no timestamp": 1}
    run("serve-dataset")
    run("serve-dataset", "--version", "v2", exit_code=EXIT_FAILED)
    assert_rows(
        VocabularyStore(root).read(),
        [("10", "1", "v1"), ("20", "2", "v1"), ("30", "3", "v1")],
    )


@pytest.mark.parametrize("deliver", ["table"], indirect=True)
def test_ingestion_commands(run, deliver):
    rows = [
        "id" + ",analysis_audio_features" * 8 + ",tempo",
        "1" + ",0.5" * 9,
        "2" + ",2" * 9,
    ]
    files = {
        "a.zip": make_zip({"measurements.csv": "\n".join(rows)}),
        "a.tar.gz": make_tar([("users.idomaar", b"user\t1\t1\t{}")]),
        "production/sessions/a": parquet(arrival_seq=[1]),
    }
    folder = deliver(files)
    assert run(
        "sheets", "--input", folder, "--header-rows", "measurements.csv", "1"
    ) == {"ok": 1}
    assert run("sheet-features", "named") == {
        **run("sheet-features", "keyword"),
        "accepted": 1,
    }
    assert run("sheet-tracks", "--sheet", "measurements.csv") == {
        "accepted": 0,
        "rejected": 2,
    }
    assert (
        run("typed-sheet", "measurements.csv", "--archive", "a.zip")["types"]["tempo"]
        == "double"
    )
    assert run("catalog", "--input", folder) == {"deliveries": 1}
    assert run("compact", "--input", folder) == {"new_events": 1}


def test_runs_only_selected_stage(run, root):
    assert list(run("run", "--input", data_dir("sf0.001"), "--stage", "validate")) == [
        "validate"
    ]
    assert root.names() == ["runs", "validated"]


def test_query_command_writes_result_to_parquet(spark, run):
    result = run("query", "validate_listeners", "--input", data_dir("sf0.001"))
    assert spark.read.parquet(result["path"]).count() == result["rows"] > 0


def test_streaming_builds_model_inputs_from_feedback_log(spark, run, root, tmp_path):
    inbox(spark, tmp_path, "model_vocabs", [("pretrain/d/r/vocab.pkl", at(0), 10, 2)])
    (tmp_path / "model_vocabs").rename(tmp_path / "model_vocabs.parquet")
    run(
        "reload-vocab",
        "--input",
        str(tmp_path),
        "--run-id",
        "unknown",
        exit_code=EXIT_FAILED,
    )
    run("reload-vocab", "--input", str(tmp_path), "--run-id", "r", "--date", "d")
    run(
        "stream",
        "session-state",
        "--input",
        inbox(spark, tmp_path, "feedback_log", [make_event(1, "s", [10, 99])]),
    )
    run(
        "stream",
        "model-inputs",
        "--input",
        inbox(spark, tmp_path, "rec_requests", [(1, "s", None, at(0))]),
    )
    model_inputs = ModelInputsJob(root, SessionStateJob(root).sessions).result()
    assert_rows(model_inputs.select("top_n", "prefix_item_idxs"), [(20, [2])])
