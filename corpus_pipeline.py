"""Convert raw documents to training token files in five stages, each reading the previous stage's persisted output."""

from __future__ import annotations

import argparse
import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playloom.llm.corpus import read_corpus_table
from playloom.llm.decontamination import decontaminate
from playloom.llm.mixing import assign_cyclic_weights, mix_sources
from playloom.llm.near_dedup import drop_near_duplicates
from playloom.llm.quality import filter_quality
from playloom.llm.queries import MIX_PARAMS, SOURCE_WEIGHTS, round_trip_token_files
from playloom.llm.stage_log import StageLog
from playloom.session import build_session, new_temp_location
from playloom.sources.location import Location


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the base quality rules or the thresholds for their language and source.

    Null or empty texts are dropped, and long texts are evaluated without truncation. A null language or source forms
    its own group. Thresholds are inclusive. Null ids and duplicate rows get no special handling.
    """
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each connected component.

    Documents are linked if their five-word shingle similarity is at least 80%. Long texts are compared without
    truncation. Null or empty texts and rows with a null id are never linked and are always kept. If several rows share
    an id, the one with the lexicographically greatest text represents it.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and remove the overlapping text from the rest.

    Texts are searched in full, and ``n_chars`` is updated after a removal. Null or empty texts are unchanged. Null ids
    and duplicate rows get no special handling. With an empty benchmark, this stage is a no-op.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document zero, one or two times so that every source reaches its target.

    A null source counts as its own source and sorts last when weights are assigned. A null or empty text is sampled
    once if its source has a target, and long texts are never truncated. Ties between rows of equal size, including
    duplicates, are broken by a seeded hash.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_PARAMS)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: Location | None = None
) -> DataFrame:
    """Write each row as token ids, and return its position, length and checksum in the token files.

    Texts are encoded without truncation, and a null or empty text encodes to just the end-of-document token. Rows with
    a null id come first, and copies created by source mixing are written consecutively.
    """
    return round_trip_token_files(docs, target=target)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("source_mixing", mix_to_target_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, and return the persisted output of the last stage.

    Every stage returns an empty result for empty input. Extra columns, regardless of name, pass through all stages
    except the last, which ignores them. All results are kept under ``output``, which defaults to a new directory under
    ``spark.checkpoint.dir``. Given the same ``output``, an interrupted run resumes after its last completed stage.
    """
    output_dir = (
        Location(spark, output) if output else new_temp_location(spark, "corpus")
    )
    stage_log = StageLog(output_dir, Location(spark, str(sf_dir)).uri)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not stage_log.record(name):
            attempt = stage_log.new_attempt(name)
            stage_fn = (
                partial(stage, target=attempt / "tokens")
                if stage is write_tokens
                else stage
            )
            stage_log.finish(name, attempt, stage_fn(spark, docs, sf_dir))
        docs = stage_log.result(name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's output directory and row count as JSON."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="folder of the tables documents and benchmark"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the result of each stage and the token files",
    )
    options = parser.parse_args(argv)
    spark = build_session()
    run(spark, options.input, options.output)
    stage_log = StageLog(
        Location(spark, options.output), Location(spark, options.input).uri
    )
    print(json.dumps({name: stage_log.summary(name) for name, _ in STAGES}, indent=2))


if __name__ == "__main__":
    main()
