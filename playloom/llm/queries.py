"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from playloom.llm.chain_dedup import fuzzy_repeats
from playloom.llm.corpus import read_corpus_table, text_or_empty
from playloom.llm.decontamination import find_contamination
from playloom.llm.graph_search import find_nearest_neighbours
from playloom.llm.html_extraction import extract_main_text, fit_extractor
from playloom.llm.minhash import Similarity
from playloom.llm.mixing import Mix, assign_cyclic_weights, plan_mix
from playloom.llm.near_dedup import near_duplicates
from playloom.llm.nn_descent import build_graph
from playloom.llm.pii import PII_RULES, detect_pii
from playloom.llm.quality import assess_quality
from playloom.llm.sharding import write_shards
from playloom.llm.suffix_dedup import exact_repeats
from playloom.llm.token_files import read_token_files, write_token_files
from playloom.session import new_temp_location
from playloom.sources.location import Location

NUM_SHARDS = 24
SOURCE_WEIGHTS = (3, 1, 2)
MIX_PARAMS = Mix(total_share=1.5, max_rate=2)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
QUERY_ID_STRIDE = 20


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 24 shuffled shards and return each document's position, size and checksum.

    ``law`` names the balancing strategy. Shards are balanced by row count, so adding a shard would move most rows
    and ``grown_shard`` is null.
    """
    return write_shards(
        _documents(spark, data_dir), new_temp_location(spark, "shards"), NUM_SHARDS
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 8).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an extractor and return the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by at least 85% similarity on three-word shingles."""
    return near_duplicates(
        _documents(spark, data_dir), Similarity(shingle_words=3, threshold=0.85)
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the documents through token files and return each document's offset, length and checksum."""
    return round_trip_token_files(_documents(spark, data_dir))


def round_trip_token_files(
    docs: DataFrame, tokenizer_dir: str | None = None, target: Location | None = None
) -> DataFrame:
    """Write token files to a new directory, then read back each document's offset, length and checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable, and ``target`` to a directory under
    ``spark.checkpoint.dir``.
    """
    output_dir = target or new_temp_location(docs.sparkSession, "tokens")
    write_token_files(
        docs,
        output_dir,
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
        by_word=True,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(output_dir).select("doc_id", "start", "n_tokens", checksum)


def fuzzy_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words in which 80% of the words match a passage in another document."""
    return fuzzy_repeats(_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest covering only the rule-based matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span.by_rule)
    return detect_pii(_documents(spark, data_dir)).documents.select(
        "doc_id",
        *(count_rule_spans(rule.kind) for rule in PII_RULES),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    contamination = find_contamination(
        _documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and the thresholds for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assess_quality(_documents(spark, data_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept"
    )


def exact_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are duplicated exactly across documents."""
    return exact_repeats(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix 1.5 times the corpus size and return the number of words sampled from each document."""
    docs = _documents(spark, data_dir)
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_PARAMS)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the top 20 neighbours by inner product for each row with an ID divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_graph(embeddings), embeddings.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    ).rows
