"""Near-duplicate detection by banded MinHash with sequential Bayesian verification."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from playloom.functions.columns import record
from playloom.llm.batches import (
    Batches,
    to_bytes_list,
    groups,
    map_columns,
    map_records,
    iter_chunks,
    limit_batch_size,
)
from playloom.llm.components import connected_components
from playloom.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    repartition_if_small,
    row_struct,
)
from playloom.llm.minhash import (
    Similarity,
    Tile,
    parities,
    shingle_hashes,
    compute_sketches,
)
from playloom.operators.joins import lookup
from playloom.operators.staging import (
    Staged,
    StageFn,
    checkpoint,
    get_shuffle_partitions,
    stage,
    workspace,
)

TILE_SHINGLES = 250_000

# Fixed per-document overhead, added to the shingle count when sizing tiles.
_ROW_WEIGHT = 64
# Screening tiles carry no text, so they hold this many times more documents.
_SCREENING_CAPACITY_FACTOR = 8
# Minimum documents per tile side when a group is split to use idle tasks.
_MIN_TILE_ROWS = 96
# With at least this many ``outsider`` rows in a group, counting shingles is cheaper than pairwise comparison.
# Affects performance only.
_LARGE_GROUP_SIZE = 256


def near_duplicates(
    docs: DataFrame,
    params: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    ``component_id`` is the smallest id in a connected component of similar documents, and that document is kept.

    1. Documents with identical shingle sets are linked by fingerprint, and only the smallest id enters the LSH buckets.
    2. Each candidate is compared with the most central document in its buckets. This connects a cluster of near
       duplicates of any size with one comparison per member.
    3. In buckets that still span multiple components, members outside the largest component are compared with all
       other members. A candidate pair is therefore skipped only if its documents are already connected, or one of them
       provably has too little overlap with any other. Pairs are screened on sketches first, and text is joined only to
       tiles where the document still has a candidate, which avoids replicating templated texts across many tiles.

    Comparisons run in tiles of about ``tile_shingles`` shingles per side, and candidate pairs are never materialised.

    A null, empty or blank text has no shingles and matches nothing. Rows with a null id are excluded. An id with
    multiple rows gets one result, for its greatest text. The similarity threshold is inclusive. Long texts are never
    truncated. Extra columns are ignored, and empty input returns no rows.
    """
    return _find_duplicate_components(
        select_id_and_text(deduplicate_by_id(docs)), params, tile_shingles
    )


def drop_near_duplicates(
    docs: DataFrame, params: Similarity = Similarity()
) -> DataFrame:
    """Return one row per document that ``near_duplicates`` keeps, plus rows with a null id, preserving all columns."""
    unique_docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _find_duplicate_components(
            select_id_and_text(unique_docs), params, TILE_SHINGLES
        )
        .filter(~col("kept"))
        .select("doc_id")
    )
    return lookup(
        unique_docs.select("doc_id", row_struct(docs)),
        duplicate_ids,
        "doc_id",
        "left_anti",
        wide=True,
    ).select("row.*")


def _find_duplicate_components(
    texts: DataFrame, params: Similarity, tile_shingles: int
) -> DataFrame:
    with workspace(texts.sparkSession, "near-duplicates") as stage_fn, limit_batch_size(
        texts.sparkSession
    ):
        sketches = stage_fn(_sketch_documents(texts, params))
        exact_duplicates = _find_exact_duplicates(sketches)
        members = _get_bucket_members(
            lookup(
                sketches,
                exact_duplicates,
                "doc_id",
                "left_anti",
                skewed=False,
                wide=True,
            ),
            stage_fn,
        )
        candidate_ids = stage(members.frame.select("doc_id").distinct())
        signatures, candidate_texts = (
            lookup(df, candidate_ids, "doc_id", "left_semi", skewed=False, wide=True)
            for df in (sketches.frame.select("doc_id", "bands", "signature"), texts)
        )
        features = stage_fn(signatures.join(candidate_texts, "doc_id")).frame
        centre_edges = _find_verified_edges(
            _assign_tiles(stage(_group_by_centre(members)), features, tile_shingles),
            params,
        )
        labels = connected_components(exact_duplicates.frame.union(centre_edges.frame))
        unresolved = _prune_large_groups(
            stage(_group_cross_component_candidates(members, labels, stage_fn)),
            features,
            params,
        )
        if (
            unresolved.rows
            and (
                screened := stage_fn(
                    _screen_candidates(unresolved, features, params, tile_shingles)
                )
            ).rows
        ):
            if (
                extra_edges := _find_verified_edges(
                    screened.frame.join(features, "doc_id"), params
                )
            ).rows:
                labels = connected_components(labels.frame.union(extra_edges.frame))
        labelled = lookup(
            sketches.frame.select("doc_id", "n_shingles"),
            labels,
            "doc_id",
            "left",
            skewed=False,
        )
        result_cols = {
            "component_id": coalesce("component_id", "doc_id"),
            "kept": col("component_id").isNull(),
        }
        return checkpoint(labelled.withColumns(result_cols))


def _sketch_documents(texts: DataFrame, params: Similarity) -> DataFrame:
    def sketch_batches(batches: Batches) -> Iterator[tuple]:
        for chunk in iter_chunks(batches):
            for doc_id, sketch in zip(
                chunk["doc_id"].to_pylist(),
                compute_sketches(to_bytes_list(chunk["text"]), params),
            ):
                yield doc_id, *sketch

    schema = "doc_id bigint, n_shingles bigint, fingerprint binary, bands array<bigint>, signature binary"
    return map_records(repartition_if_small(texts), sketch_batches, schema)


def _find_exact_duplicates(sketches: Staged) -> Staged:
    """Map each duplicate document to the smallest id with the same shingle set (``original``)."""
    fingerprints = sketches.frame.filter("n_shingles > 0").select(
        "doc_id", "fingerprint"
    )
    id_ranges = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    matched = lookup(
        fingerprints,
        id_ranges.filter("original < last").drop("last"),
        "fingerprint",
        keys_from=sketches,
    )
    return stage(matched.filter("doc_id != original").select("doc_id", "original"))


def _get_bucket_members(sketches: DataFrame, stage_fn: StageFn) -> Staged:
    """Return the members of all non-singleton LSH buckets, with ``centrality`` as the sum of their bucket sizes."""
    banded = stage_fn(
        sketches.select("doc_id", "n_shingles", explode("bands").alias("bucket"))
    )
    shared_buckets = stage_fn(
        banded.frame.groupBy("bucket").count().filter("count > 1")
    )
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    return stage_fn(
        lookup(banded, shared_buckets, "bucket")
        .withColumn("centrality", centrality)
        .drop("count")
    )


def _group_by_centre(members: Staged) -> DataFrame:
    """Group each candidate with the most central document in its buckets, whose id is the group key (``home``)."""
    rank_key = record(
        centrality=col("centrality"),
        first=bitwise_not("doc_id"),
        n_shingles=col("n_shingles"),
    )
    bucket_centres = members.frame.groupBy("bucket").agg(
        F.max(rank_key).alias("centre")
    )
    doc_centres = (
        lookup(members, bucket_centres, "bucket")
        .groupBy("doc_id", "n_shingles")
        .agg(F.max("centre").alias("centre"))
    )
    centre_id = bitwise_not("centre.first")
    pair = array(
        record(doc_id=col("doc_id"), n_shingles=col("n_shingles"), outsider=lit(False)),
        record(
            doc_id=centre_id, n_shingles=col("centre.n_shingles"), outsider=lit(True)
        ),
    )
    assignments = (
        doc_centres.filter(centre_id != col("doc_id"))
        .select(centre_id.alias("home"), inline(pair))
        .distinct()
    )
    return assignments.withColumn("component_id", col("doc_id"))


def _group_cross_component_candidates(
    members: Staged, labels: Staged, stage_fn: StageFn
) -> DataFrame:
    """Group the members of each multi-component bucket, using its largest component's id as the group key (``home``).

    The many buckets of one near-duplicate cluster thus share a group, and each text is shuffled to it only once.
    """
    labelled = lookup(members, labels, "doc_id", "left", skewed=False)
    components = stage_fn(
        labelled.withColumn("component_id", coalesce("component_id", "doc_id")).drop(
            "centrality"
        )
    )
    component_sizes = components.frame.groupBy("bucket", "component_id").count()
    largest = max_by("component_id", struct("count", bitwise_not("component_id")))
    group_keys = (
        component_sizes.groupBy("bucket")
        .agg(largest.alias("home"), count("*").alias("parts"))
        .filter("parts > 1")
    )
    assignments = (
        lookup(components, group_keys.drop("parts"), "bucket").drop("bucket").distinct()
    )
    return assignments.withColumn("outsider", col("component_id") != col("home"))


def _prune_large_groups(
    assignments: Staged, features: DataFrame, params: Similarity
) -> Staged:
    """Remove documents from large groups when they can't be similar to any other member.

    Shared boilerplate fills buckets with otherwise unrelated texts, and comparing them all would take quadratic time.
    A document's unique shingles (``own``) count towards every union but no intersection, so a single shingle frequency
    count gives an upper bound on all its Jaccard similarities.
    """
    large_groups = stage(
        assignments.frame.filter("outsider")
        .groupBy("home")
        .count()
        .filter(col("count") >= _LARGE_GROUP_SIZE)
        .drop("count")
    )
    if not large_groups.rows:
        return assignments

    def explode_shingles(batches: Batches) -> Iterator[tuple]:
        for chunk in iter_chunks(batches):
            shingle_sets = list(
                shingle_hashes(to_bytes_list(chunk["text"]), params.shingle_words)
            )
            yield np.repeat(
                chunk["doc_id"].to_numpy(), list(map(len, shingle_sets))
            ), np.concatenate(shingle_sets).view(np.int64)

    members = stage(lookup(assignments, large_groups, "home")).frame
    texts = features.select("doc_id", "text").join(members, "doc_id", "left_semi")
    unique_counts = (
        map_columns(texts, explode_shingles, "doc_id bigint, shingle bigint")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )
    with_counts = stage(
        members.join(unique_counts, "doc_id", "left").fillna(0, ["own"])
    )
    size = col("n_shingles")
    with_group_min = lookup(
        with_counts,
        with_counts.frame.groupBy("home").agg(F.min("own").alias("fewest")),
        "home",
    )
    below_threshold = with_group_min.filter(
        size - col("own") + 1 < (size + col("fewest")) * params.threshold
    )
    return stage(
        assignments.frame.join(below_threshold, ["home", "doc_id"], "left_anti")
    )


def _screen_candidates(
    assignments: Staged, features: DataFrame, params: Similarity, tile_shingles: int
) -> DataFrame:
    """Return the tile assignments where a document may have a match, based on sketches alone."""

    def compute_bitmaps(batches: Batches) -> Iterator[tuple]:
        for chunk in iter_chunks(batches):
            shingle_sets = shingle_hashes(
                to_bytes_list(chunk["text"]), params.shingle_words
            )
            yield chunk["doc_id"], chunk["bands"], chunk["signature"], list(
                map(parities, shingle_sets)
            )

    schema = "doc_id bigint, bands array<bigint>, signature binary, parities binary"
    sketches = map_columns(
        features.join(assignments.frame, "doc_id", "left_semi"), compute_bitmaps, schema
    )
    tiles = _assign_tiles(
        assignments, sketches, tile_shingles, _SCREENING_CAPACITY_FACTOR
    )
    bounds = params.pruning_bounds()
    output_schema = tiles.drop("bands", "signature", "parities").schema.toNullable()

    def screen_tile(rows: pa.RecordBatch) -> Iterator[tuple]:
        candidates = rows.select(output_schema.names).filter(
            Tile(rows, params, bounds).hopeful()
        )
        return zip(*(column.to_pylist() for column in candidates.columns))

    return _map_tiles(tiles, screen_tile, output_schema.toDDL())


def _find_verified_edges(tiles: DataFrame, params: Similarity) -> Staged:
    """Return edges between components, verified by the exact Jaccard similarity of the texts."""
    bounds = params.pruning_bounds()
    return stage(
        _map_tiles(
            tiles, lambda rows: Tile(rows, params, bounds).links(), "a bigint, b bigint"
        )
    )


def _assign_tiles(
    assignments: Staged,
    features: DataFrame,
    tile_shingles: int,
    capacity_factor: int = 1,
) -> DataFrame:
    """Replicate document features across tiles so that each ``outsider`` row is paired with every member of its group.

    A group's ``outsider`` documents are hashed into grid rows and all its members into grid columns. The grid is sized
    by data volume, or larger if needed to keep the tasks busy. Each cell is one ``tile``, which may hold
    ``capacity_factor`` times the usual volume.
    """
    n_partitions = get_shuffle_partitions(features)

    def count_splits(condition: Column, parallelism: float) -> Column:
        by_weight = F.sum(when(condition, col("n_shingles") + _ROW_WEIGHT)) / (
            capacity_factor * tile_shingles
        )
        by_count = least(count_if(condition) / _MIN_TILE_ROWS, lit(parallelism))
        return ceil(greatest(by_weight, by_count, lit(1)))

    grid_dims = count_splits(col("outsider"), n_partitions**0.5).alias(
        "rows"
    ), count_splits(lit(True), n_partitions).alias("columns")
    grids = assignments.frame.groupBy("home").agg(*grid_dims).filter("columns > 1")
    with_grid = lookup(assignments, grids, "home", "left").fillna(
        1, ["rows", "columns"]
    )
    doc_row = pmod(xxhash64("doc_id"), "rows")
    doc_column = pmod(xxhash64("doc_id"), "columns")
    target_tiles = transform(
        sequence(lit(0), col("rows") - 1),
        lambda row: record(row=row, column=doc_column),
    )
    row_tiles = transform(
        sequence(lit(0), col("columns") - 1),
        lambda column: record(row=doc_row, column=column),
    )
    probe_only_tiles = F.filter(
        row_tiles, lambda tile: col("outsider") & (tile["column"] != doc_column)
    )
    role_cols = {
        "probe": col("outsider") & (col("row") == doc_row),
        "target": col("column") == doc_column,
    }
    tiles = (
        with_grid.join(features, "doc_id")
        .select("*", inline(concat(target_tiles, probe_only_tiles)))
        .withColumns(role_cols)
    )
    return tiles.withColumn("tile", expr("row * columns + column")).drop(
        "row", "column", "rows", "columns"
    )


def _map_tiles(
    tiles: DataFrame, tile_fn: Callable[[pa.RecordBatch], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``tile_fn`` to each tile and return its rows. A group's tiles are assigned to partitions round-robin."""

    def process_partition(batches: Batches) -> Iterator[tuple]:
        return (
            result
            for rows in groups(batches, "home", "tile")
            for result in tile_fn(rows)
        )

    n_partitions = get_shuffle_partitions(tiles)
    partitioned = tiles.repartitionById(
        n_partitions, pmod(F.hash("home") + col("tile"), lit(n_partitions)).cast("int")
    )
    return map_records(
        partitioned.sortWithinPartitions("home", "tile"), process_partition, schema
    )
