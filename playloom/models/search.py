"""Exact top-k vector search implemented as two partitioned joins.

Points are partitioned into cells. Each query first probes its own cell and uses the k-th lowest cost (squared
distance) as an upper bound, ``limit``. It then probes only the cells that could contain a closer point, which keeps
the result exact while normally avoiding a full scan.

To handle skew, oversized cells are split into parts, and the queries of a hot part are salted (the ``lane`` column).
This bounds the points and queries per task regardless of the vector distribution.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from playloom.functions.vectors import to_list_array, to_matrix
from playloom.models.cells import BoxCells, count_up, squared_distances
from playloom.operators.joins import lookup
from playloom.operators.ordering import top_per_group
from playloom.operators.staging import (
    checkpoint,
    deal_out,
    get_shuffle_partitions,
    stage,
)
from playloom.sources.tables import create_small_table

PART_POINTS = 32_768
LANE_QUERIES = 16_384

# Cell boundaries are fit on a sample of at most ``_MAX_CELLS * _SAMPLE_PER_CELL`` vectors.
_MAX_CELLS = 16_384
_SAMPLE_PER_CELL = 32
_MIN_SAMPLE = 2_048
_MIN_QUERIES_PER_SALT = 1_024
_COST_MATRIX_SIZE = 1 << 20
_MAX_BLOCK_PROBES = 1 << 19


@dataclass(frozen=True)
class _IndexLayout:
    cells: BoxCells
    parts: np.ndarray
    """Number of parts in each cell."""


def _assign_cells(
    choose: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield batch.append_column(
            "cell", pa.array(choose(to_matrix(batch["vector"])), pa.int64())
        )


def _partition_points(points: DataFrame) -> tuple[DataFrame, _IndexLayout] | None:
    """Assign each point a ``cell`` and ``part``, or return None if empty. Collects at most one count row per cell."""
    staged = stage(points)
    if not staged.rows:
        return None
    num_cells = min(math.ceil(staged.rows / BoxCells.POINTS), _MAX_CELLS)
    sample_size = max(num_cells * _SAMPLE_PER_CELL, _MIN_SAMPLE)
    sample = (
        staged.frame.select("vector")
        .sample(min(1.0, sample_size / staged.rows), seed=0)
        .toArrow()
    )
    cells = BoxCells(to_matrix(sample["vector"]), num_cells)

    schema = "point_id bigint, vector array<double>, cell bigint"
    indexed = checkpoint(
        staged.frame.mapInArrow(partial(_assign_cells, cells.cell_of), schema)
    )
    parts = np.ones(cells.count, int)
    oversized = (
        indexed.groupBy("cell")
        .agg(ceil(count("*") / PART_POINTS).alias("parts"))
        .filter("parts > 1")
        .collect()
    )
    for cell, part_count in oversized:
        parts[cell] = part_count
    part_counts = broadcast(
        create_small_table(points.sparkSession, oversized, "cell bigint, parts bigint")
    )
    part = pmod(xxhash64("point_id"), coalesce("parts", lit(1)))
    return indexed.join(part_counts, "cell", "left").withColumn("part", part).drop(
        "parts"
    ), _IndexLayout(cells, parts)


def _best(
    costs: np.ndarray, limits: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indexes of up to ``k`` lowest costs per row that are below the row's limit."""
    width = costs.shape[1]
    if width > 4 * k and np.isinf(limits).any():
        # The k-th smallest per-chunk minimum is a tight upper bound, and far cheaper than sorting the whole row.
        minima = np.minimum.reduceat(
            costs, np.arange(4 * k) * (width // (4 * k)), axis=1
        )
        limits = np.minimum(
            limits, np.nextafter(np.partition(minima, k - 1, axis=1)[:, k - 1], np.inf)
        )
    rows, columns = np.divmod(
        np.flatnonzero(costs < limits.astype(costs.dtype)[:, None]), width
    )
    top_k = np.lexsort([costs[rows, columns], rows])[count_up(np.bincount(rows)) < k]
    return rows[top_k], columns[top_k]


def _search_partition(k: int, probes: pa.Table, points: pa.Table) -> pa.Table:
    """Return each probe with the IDs and costs of its nearest points within one part."""
    rows = [np.empty(0, int)]
    columns = [np.empty(0, int)]
    costs = [np.empty(0)]
    if len(probes) and len(points):
        points = points.sort_by("point_id")
        ids = points["point_id"].to_numpy()
        vectors = to_matrix(points["vector"])
        point_terms = np.vstack(
            [vectors.T, np.ones(len(ids)), (vectors**2).sum(axis=1)]
        )
        offset = 0
        for block in probes.combine_chunks().to_batches(
            _COST_MATRIX_SIZE // len(points) + 1
        ):
            queries = to_matrix(block["vector"])
            cost_matrix = (
                np.column_stack(
                    [-2 * queries, (queries**2).sum(axis=1), np.ones(len(block))]
                )
                @ point_terms
            )
            excluded_columns = np.searchsorted(
                ids, block["excluded"].flatten().to_numpy()
            )
            cost_matrix[
                pc.list_parent_indices(block["excluded"]).to_numpy(), excluded_columns
            ] = np.inf
            block_rows, block_columns = _best(cost_matrix, block["limit"].to_numpy(), k)
            rows.append(offset + block_rows)
            columns.append(block_columns)
            costs.append(squared_distances(queries[block_rows], vectors[block_columns]))
            offset += len(block)
    match_counts = np.bincount(np.concatenate(rows), minlength=len(probes))
    return (
        probes.select(["query_id", "vector", "cell"])
        .append_column(
            "point_id",
            to_list_array(
                points["point_id"].to_numpy()[np.concatenate(columns)], match_counts
            ),
        )
        .append_column("cost", to_list_array(np.concatenate(costs), match_counts))
    )


def _run_probes(
    probes: DataFrame, points: DataFrame, excluded: DataFrame | None, k: int
) -> DataFrame:
    """Run each probe ``(query_id, vector, limit, cell, part)`` against its part, replicating points once per salt."""
    staged = stage(probes)
    probes = staged.frame
    queries_per_salt = min(
        LANE_QUERIES,
        max(_MIN_QUERIES_PER_SALT, staged.rows // (2 * get_shuffle_partitions(probes))),
    )
    salt_counts = stage(
        probes.groupBy("cell", "part").agg(
            ceil(count("*") / queries_per_salt).alias("lanes")
        )
    )
    if excluded is None:
        probes = probes.withColumn("excluded", array().cast("array<bigint>"))
    else:
        probes = probes.join(excluded, ["query_id", "cell", "part"], "left")
    probes = lookup(probes, salt_counts, ["cell", "part"]).withColumn(
        "lane", pmod(xxhash64("query_id"), "lanes")
    )
    all_salts = explode(sequence(lit(0), col("lanes") - 1))
    replicated_points = lookup(points, salt_counts, ["cell", "part"]).withColumn(
        "lane", all_salts
    )

    group_keys = ("cell", "part", "lane")
    left, right = (
        deal_out(df, *group_keys).groupBy(*group_keys)
        for df in (probes, replicated_points)
    )
    result_fields = (
        "vector array<double>, cell bigint, point_id array<bigint>, cost array<double>"
    )
    return left.cogroup(right).applyInArrow(
        lambda probe_rows, point_rows: _search_partition(k, probe_rows, point_rows),
        f"query_id {dict(probes.dtypes)['query_id']}, {result_fields}",
    )


def _generate_additional_probes(
    layout: _IndexLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Generate a probe for each part that a query has not searched and that could contain a point below its limit."""
    block_size = max(1, _MAX_BLOCK_PROBES // int(layout.parts.sum()))
    for batch in batches:
        for offset in range(0, len(batch), block_size):
            block = batch.slice(offset, block_size)
            rows, cells = layout.cells.within(
                to_matrix(block["vector"]), block["limit"].to_numpy()
            )
            part_counts = layout.parts[cells]
            rows = np.repeat(rows, part_counts)
            cells = np.repeat(cells, part_counts)
            parts = count_up(part_counts)
            unvisited = (cells != block["cell"].to_numpy()[rows]) | (parts != 0)
            probes = block.drop_columns(["cell"]).take(rows[unvisited])
            yield probes.append_column(
                "cell", pa.array(cells[unvisited])
            ).append_column("part", pa.array(parts[unvisited]))


def find_nearest_neighbors(
    queries: DataFrame, points: DataFrame, k: int, exclusions: DataFrame | None = None
) -> DataFrame:
    """Return each query's ``k`` nearest points, or all if there are fewer, as ``query_id, point_id, cost, rank``.

    ``queries`` and ``points`` each have two columns: a unique ID and a vector. ``exclusions`` holds (query ID,
    point ID) pairs that must not be returned. They are grouped by part, so a query may have any number of them.
    """
    queries = queries.toDF("query_id", "vector")
    id_field = f"query_id {dict(queries.dtypes)['query_id']}"
    index = _partition_points(points.toDF("point_id", "vector"))
    if index is None:
        return create_small_table(
            queries.sparkSession,
            [],
            f"{id_field}, point_id bigint, cost double, rank int",
        )
    indexed_points, layout = index
    excluded = None
    if exclusions is not None:
        indexed_exclusions = lookup(
            exclusions.toDF("query_id", "point_id"),
            indexed_points.drop("vector"),
            "point_id",
        )
        exclusions_by_part = indexed_exclusions.groupBy("query_id", "cell", "part")
        excluded = checkpoint(
            exclusions_by_part.agg(collect_set("point_id").alias("excluded"))
        )

    probe_schema = f"{id_field}, vector array<double>, limit double, cell bigint"
    no_limit = lit(float("inf"))
    assign_initial_cells = partial(_assign_cells, layout.cells.cell_of)
    probes = queries.withColumn("limit", no_limit).mapInArrow(
        assign_initial_cells, probe_schema
    )
    candidates = _run_probes(
        probes.withColumn("part", lit(0).cast("bigint")), indexed_points, excluded, k
    )
    if layout.parts.sum() > 1:
        candidates = checkpoint(candidates)
        limit = when(size("cost") == k, array_max("cost")).otherwise(no_limit)
        bounded_queries = candidates.select(
            "query_id", "vector", limit.alias("limit"), "cell"
        )
        probes = bounded_queries.mapInArrow(
            partial(_generate_additional_probes, layout), f"{probe_schema}, part bigint"
        )
        candidates = candidates.unionByName(
            _run_probes(probes, indexed_points, excluded, k)
        )
    matches = candidates.select("query_id", inline(arrays_zip("point_id", "cost")))
    return top_per_group(
        matches, ["query_id"], [col("cost"), col("point_id")], k, "rank"
    )
