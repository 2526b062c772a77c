import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

import corpus_pipeline
from playloom.llm.corpus import SCHEMAS
from playloom.llm.token_files import read_token_files
from playloom.sources.location import Location
from playloom.sources.tables import create_small_table
from tests.helpers import assert_rows, collect_dicts
from tests.llm.samples import (
    documents,
    replace_words,
    edge_case_rows,
    random_words,
    text_from,
    with_conflicting_columns,
)

BENCHMARK_ITEM = random_words("item", 20)


def write_data_folder(spark, input_dir, rows):
    pq.write_table(documents(spark, rows).toArrow(), input_dir / "documents.parquet")
    benchmark_df = create_small_table(
        spark, [(1, text_from(BENCHMARK_ITEM))], SCHEMAS["benchmark"]
    )
    pq.write_table(benchmark_df.toArrow(), input_dir / "benchmark.parquet")
    return str(input_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        *edge_case_rows(),
        (10, text_from(word + "$$$" for word in random_words(10, 100))),
        (11, text_from(random_words(11, 200))),
        (12, text_from(replace_words(random_words(11, 200), {100}))),
        (13, text_from(random_words(13, 100), BENCHMARK_ITEM)),
    ]
    input_dir, docs_df, id_counts_by_stage = (
        write_data_folder(spark, tmp_path, []),
        with_conflicting_columns(documents(spark, rows)),
        [],
    )
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, input_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        id_counts_by_stage.append(
            Counter(row["doc_id"] for row in collect_dicts(docs_df))
        )

    filtered, deduplicated, decontaminated, mixed, tokenized = id_counts_by_stage
    assert filtered == Counter(
        [None, -(2**63), 2**63 - 1, 5, 6, 6, 6, 7, 7, 11, 12, 13]
    )
    assert deduplicated == Counter([None, -(2**63), 5, 6, 7, 11, 13])
    assert decontaminated == deduplicated - Counter([13])
    assert mixed.keys() == decontaminated.keys() and max(mixed.values()) == 2
    assert tokenized == mixed


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_keep_null_and_empty_text_rows_exactly_once(
    spark, tmp_path, stage
):
    rows = [(None, None, None), (1, None), (2, ""), (3, text_from(random_words(3, 40)))]
    result_df = stage(
        spark,
        with_conflicting_columns(documents(spark, rows)),
        write_data_folder(spark, tmp_path, []),
    )
    assert_rows(
        result_df.filter("doc_id is distinct from 3").select("doc_id"),
        [(None,), (1,), (2,)],
    )


def test_handles_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, []))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )


def test_failed_run_resumes_and_writes_token_files_to_output(
    spark, root, tmp_path, monkeypatch, capsys
):
    calls = []

    def drop_first(spark, docs_df, input_dir):
        calls.append("drop")
        return docs_df.filter("doc_id > 1")

    def fail_once(spark, docs_df, input_dir):
        calls.append("fail")
        return (
            docs_df
            if calls.count("fail") > 1
            else docs_df.withColumn("text", raise_error("stopped").cast("string"))
        )

    stages = [("drop", drop_first), ("fail", fail_once), corpus_pipeline.STAGES[-1]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    input_dir = write_data_folder(
        spark, tmp_path, [(1, "one"), (2, "two"), (3, "three words here")]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, input_dir, root.path)
    corpus_pipeline.main(["--input", input_dir, "--output", root.path])

    summary = json.loads(capsys.readouterr().out)
    assert calls == ["drop", "fail", "fail"]
    assert [stage["rows"] for stage in summary.values()] == [2, 2, 2]
    assert (token_output_dir := summary["token_output"]["folder"]).startswith(root.path)
    assert_rows(
        read_token_files(Location(spark, token_output_dir) / "tokens").select(
            "doc_id", "n_tokens"
        ),
        [(2, 2), (3, 4)],
    )
    (tmp_path / "other").mkdir()
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path / "other", []), root.path
        )
