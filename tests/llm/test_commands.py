import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playloom.llm import cli
from tests.llm.samples import (
    documents,
    replace_words,
    embeddings,
    random_words,
    text_from,
    tokenizer_file,
)

SHARED_WORDS = random_words("shared", 80)
# The email address is synthetic test data.
ROWS = [
    (1, text_from(SHARED_WORDS)),
    (2, text_from(replace_words(SHARED_WORDS, {79}))),
    (3, text_from(random_words(3, 30), ["ann@example.org"]), "en", "books"),
    (4, "too short"),
]


@pytest.fixture
def command(spark, tmp_path, monkeypatch, capsys):
    """Provide a function that runs a CLI command on a table (``ROWS`` by default) and returns its JSON summary."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(name, *options, table=None):
        pq.write_table(
            documents(spark, ROWS).toArrow() if table is None else table,
            tmp_path / "in",
        )
        cli.main(
            [
                name,
                "--input",
                str(tmp_path / "in"),
                "--output",
                str(tmp_path / "out"),
                *map(str, options),
            ]
        )
        return json.loads(capsys.readouterr().out)

    return run_command


def stored(path, column):
    return pq.read_table(path).sort_by("doc_id")[column].to_pylist()


@pytest.mark.parametrize(
    ("arguments", "ids"),
    [
        (("quality", "--min-words", 40), [1, 2]),
        (("near-dedup", "--threshold", 0.9), [1, 3, 4]),
        (("mix", "--weight", "books", 1, "--max-rate", 3), [3, 3, 3]),
        (("shuffle", "--shards", 2), [1, 2, 3, 4]),
    ],
)
def test_selection_commands_write_expected_documents(command, tmp_path, arguments, ids):
    assert command(*arguments) == {"rows": len(ids)}
    assert stored(tmp_path / "out", "doc_id") == ids


@pytest.mark.parametrize("name", ["cut-repeats", "cut-fuzzy-repeats"])
def test_cut_repeats_commands_remove_duplicate_passages(command, tmp_path, name):
    command(name)
    assert stored(tmp_path / "out", "text") == [
        ROWS[0][1],
        " x79",
        ROWS[2][1],
        ROWS[3][1],
    ]


def test_cut_benchmark_drops_contaminated_documents(command, tmp_path):
    pq.write_table(
        pa.table({"item_id": ["a"], "text": [text_from(SHARED_WORDS[:20])]}),
        tmp_path / "items",
    )
    command("cut-benchmark", "--benchmark", tmp_path / "items")
    assert stored(tmp_path / "out", "doc_id") == [3, 4]


def test_personal_data_writes_pii_spans(command, tmp_path):
    command("personal-data")
    kinds = [
        [span["kind"] for span in spans]
        for spans in stored(tmp_path / "out/spans", "spans")
    ]
    assert kinds == [[], [], ["email"], []]


def test_mask_replaces_pii_with_placeholders(command, tmp_path):
    command("mask")
    assert stored(tmp_path / "out", "text") == [
        row[1].replace("ann@example.org", "<email>") for row in ROWS
    ]


def test_extract_writes_main_text(command, tmp_path):
    html = f"<nav><a>Home</a></nav><article><p>{text_from(SHARED_WORDS)}</p></article><footer>Imprint</footer>"
    command(
        "extract",
        "--composed-pages",
        100,
        "--trees",
        10,
        table=pa.table({"page_id": [1], "html": [html]}),
    )
    assert pq.read_table(tmp_path / "out").to_pylist() == [
        {"page_id": 1, "text": text_from(SHARED_WORDS)}
    ]


def test_tokenize_reports_counts_and_rejects_existing_output(command):
    args = "tokenize", "--tokenizer", tokenizer_file("word_bpe_49k.json"), "--end-id", 1
    assert command(*args, table=pa.table({"doc_id": [1], "text": ["two words"]})) == {
        "tokens": 3,
        "files": 1,
    }
    with pytest.raises(SystemExit):
        command(*args)


VECTORS = [(1, [1.0, 0.0], 0), (2, [1.0, 0.5], 0), (3, [0.5, 1.0], 1)]


def test_negatives_writes_hard_negatives(spark, command, tmp_path):
    command(
        "negatives",
        "--anchors",
        "vec_id = 1",
        "--scale",
        10,
        table=embeddings(spark, VECTORS).toArrow(),
    )
    assert [
        tuple(row.values()) for row in pq.read_table(tmp_path / "out").to_pylist()
    ] == [(1, 2, 1, 3, 100, 50)]


def test_search_queries_saved_index(spark, command, tmp_path, capsys):
    assert command("index", table=embeddings(spark, VECTORS).toArrow())["nodes"] == 3
    cli.main(
        [
            "search",
            "--k=1",
            f"--input={tmp_path}/in",
            f"--index={tmp_path}/out",
            f"--output={tmp_path}/found",
        ]
    )
    assert json.loads(capsys.readouterr().out)["recall"] == 1
    assert pq.read_table(tmp_path / "found").sort_by("query_id")[
        "vec_id"
    ].to_pylist() == [2, 1, 2]


def test_trie_reports_node_and_end_counts(command):
    turns = pa.table(
        {
            "conv_id": [1, 1, 2, 2],
            "turn": [0, 1] * 2,
            "role": ["user"] * 4,
            "text": ["a", "b", "a", "c"],
        }
    )
    assert command("trie", table=turns) == {"nodes": 4, "ends": 2}
