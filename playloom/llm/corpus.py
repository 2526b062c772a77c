"""Corpus table schemas and row helpers shared by all operators.

A document has a ``doc_id`` and a ``text``. Operators that return documents pack them into a single ``row`` struct
during processing, so extra columns pass through without name collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    least,
    lit,
    max_by,
    md5,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from playloom.functions.columns import named
from playloom.operators.staging import checkpoint
from playloom.sources.tables import table_location

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum task count for steps that set their own parallelism. Also bounds any per-task list on the driver.
MAX_TASKS = 100_000

_SMALL_TABLE_ROWS = 20_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema.

    Benchmark ids may be numbers or strings and embeddings may be float or double, so those keep their stored schemas.
    """
    table = table_location(spark, data_dir, name)
    return (
        spark.read.parquet(table.path)
        if name in ("benchmark", "embeddings")
        else table.read(SCHEMAS[name])
    )


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a table that has too few rows to span many input splits. Larger tables are not shuffled."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if docs.offset(_SMALL_TABLE_ROWS).isEmpty()
        else docs
    )


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def row_struct(docs: DataFrame) -> Column:
    return struct(*map(named, docs.columns)).alias("row")


def unpack_with_text(rows: DataFrame, new_text: Column) -> DataFrame:
    """Unpack ``row``, replacing its text with ``new_text`` where that is not null. Update ``n_chars`` if present."""
    row = col("row").withField("text", coalesce(new_text, col("row.text")))
    if "n_chars" in (row_schema := rows.schema["row"].dataType).names:
        length = F.length(new_text).cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, col("row.n_chars")))
    return rows.select(row.alias("row")).select("row.*")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate documents for operators that use ``doc_id`` as a key. All rows with a null id are kept.

    For each duplicated id, keep the row whose text sorts last. Texts are not shuffled if the ids are already unique.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if not _has_duplicate_ids(docs_with_id):
        return docs
    canonical_row = max_by("row", struct("row.text", _content_hash())).alias("row")
    deduplicated = (
        docs_with_id.select(row_struct(docs))
        .groupBy("row.doc_id")
        .agg(canonical_row)
        .select("row.*")
    )
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from documents with a non-null id, replacing null text with an empty string."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def with_random_draws(docs: DataFrame, seed: int) -> DataFrame:
    """Return each ``row`` with its own uniform 64-bit ``draw``, independent of partitioning.

    The draw is a hash of the id. If any ids are duplicated, it is a hash of the whole row and its index among
    identical rows.
    """
    rows = docs.select(row_struct(docs))
    if not _has_duplicate_ids(docs):
        return rows.withColumn("draw", xxhash64(lit(seed), "row.doc_id"))
    row_counts = rows.groupBy(_content_hash().alias("content")).agg(
        first("row").alias("row"), count("*").alias("n")
    )
    chunk_size = 10_000
    return checkpoint(
        row_counts.withColumn("first", explode(sequence(lit(1), "n", lit(chunk_size))))
        .repartition("content", "first")
        .withColumn(
            "copy",
            explode(sequence("first", least(col("first") + chunk_size - 1, "n"))),
        )
        .select("row", xxhash64(lit(seed), "content", "copy").alias("draw"))
    )


def _has_duplicate_ids(docs: DataFrame) -> bool:
    return (docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 0) > 1


def _content_hash() -> Column:
    return md5(to_json("row"))
