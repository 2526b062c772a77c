"""Represent duplicate passages as word ranges and remove them from documents.

A passage is the zero-based word range ``start_word:end_word`` of ``doc_id``, with words split on ASCII whitespace.
``kept`` is true for the earlier occurrence and false for a duplicate that should be removed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    when,
)

from playloom.llm.batches import to_bytes_list
from playloom.llm.corpus import deduplicate_by_id, row_struct, unpack_with_text
from playloom.llm.words import split_words
from playloom.operators.joins import lookup
from playloom.operators.staging import with_pushdown_barrier


def merge_passages(spans: DataFrame, *aggregations: Column) -> DataFrame:
    """Merge overlapping or adjacent spans within each document, separately for kept and removed spans."""
    window = Window.partitionBy("doc_id", "kept").orderBy("start_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start_word") > coalesce(prev_max_end, lit(-1)))
        .withColumn("passage", count_if("opens").over(window))
        .groupBy("doc_id", "kept", "passage")
        .agg(
            F.min("start_word").alias("start_word"),
            F.max("end_word").alias("end_word"),
            *aggregations,
        )
        .drop("passage")
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove passages not marked ``kept`` from each document's text, preserving all columns.

    A fully duplicated document is retained with blank text. Rows sharing an id are deduplicated to the row the
    passages were found in, and rows with a null id pass through unchanged.
    """

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(to_bytes_list(texts), spans.to_pylist())
        return pa.array(
            [
                split_words([text]).without(0, doc_spans) if doc_spans else None
                for text, doc_spans in pairs
            ],
            pa.string(),
        )

    spans = collect_list(array("start_word", "end_word")).alias("spans")
    spans_to_remove = passages.filter(~col("kept")).groupBy("doc_id").agg(spans)
    joined = lookup(
        deduplicate_by_id(docs).select("doc_id", row_struct(docs)),
        spans_to_remove,
        "doc_id",
        "left",
        wide=True,
    )
    cleaned_text = arrow_udf(remove_spans, "string")(
        when(col("spans").isNotNull(), col("row.text")), "spans"
    )
    return unpack_with_text(
        joined.select("row", with_pushdown_barrier(shortened=cleaned_text)),
        col("shortened"),
    )
