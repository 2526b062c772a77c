"""Approximate nearest neighbours using greedy beam search over a distributed neighbour graph."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from playloom.functions.vectors import to_list_array
from playloom.llm.batches import MAX_CHUNK_BYTES, Batches, map_columns
from playloom.llm.blocks import block_nested_loop_join, slice_batches, meet
from playloom.llm.embeddings import (
    TopKAccumulator,
    to_padded_matrix,
    to_records,
    top_k_per_group,
    list_parent_indices,
    vector_field,
)
from playloom.llm.nn_descent import NeighbourGraph, select_searchable_vectors
from playloom.operators.joins import lookup
from playloom.operators.ordering import top_per_group
from playloom.operators.staging import (
    Staged,
    StageFn,
    checkpoint,
    with_pushdown_barrier,
    deal_out,
    stage,
    workspace,
)

_SHARD_BYTES = 32 << 20
# A graph up to this packed size is replicated to every task instead of being sharded. This does not affect results.
_RESIDENT_BYTES = 640 << 20
_VISITS_PER_TASK = 1_000_000
_WALKS_PER_TASK = 10_000
_NODES_AT_ONCE = 200_000
_PAIRS_AT_ONCE = 2048

# Schema of a beam's entries. ``cost`` is the negated score, so an ascending sort puts the best node first.
_ENTRIES = "array<struct<cost: double, node: bigint, links: array<bigint>>>"


@dataclass(frozen=True)
class Search:
    """Parameters for a search that returns ``k`` neighbours per query by expanding its current top ``beam`` nodes."""

    k: int = 20
    beam: int = 160
    # The beam width is doubled until recall on a random sample of up to ``recall_queries`` reaches ``min_recall``.
    min_recall: float = 0.93
    recall_queries: int = 256
    # Number of random entry points for a query vector that is not in the graph.
    entry_nodes: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.k, self.beam - self.k, self.recall_queries, self.entry_nodes) < 1
            or not 0 <= self.min_recall <= 1
        ):
            raise ValueError(
                "counts must be positive, the beam wider than k, and min_recall must lie in 0..1"
            )


@dataclass(frozen=True)
class SearchResult:
    """The result ``rows`` of a search, their measured ``recall``, and the final ``beam`` width."""

    rows: DataFrame
    recall: float
    beam: int


def find_nearest_neighbours(
    graph: NeighbourGraph, queries: DataFrame, params: Search = Search()
) -> SearchResult:
    """Find the approximate top ``k`` indexed rows by inner product for each query's ``vec_id`` and ``embedding``.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision inner
    product. Ties go to the smaller id, the row with the query's own id is excluded, and a query gets fewer than ``k``
    neighbours only if no more exist.

    A query starts at its own node if it has one. Each hop expands the nodes newly added to its beam, until the beam
    stops changing. Identical vectors share a walk. On a sharded graph, all walks advance together with two shuffles
    per hop; a graph that fits in one task is replicated instead, and the same walks run without shuffling. Recall is
    then measured against brute force on a random sample of queries. The brute-force results only determine whether to
    continue with a wider beam and are never included in the output.

    Queries are preprocessed like the input of ``build_graph``. Those that are filtered out produce no rows.
    """
    vectors = select_searchable_vectors(queries).frame.withColumn(
        "vector", F.slice("vector", 1, graph.dimensions)
    )
    with workspace(queries.sparkSession, "graph-search") as store:
        staged_queries = store(vectors.withColumnRenamed("vec_id", "query_id"))
        walks = store(
            staged_queries.frame.groupBy("vector").agg(F.min("query_id").alias("walk"))
        )
        query_to_walk = store(
            lookup(staged_queries, walks, "vector").select("query_id", "walk")
        )
        first_members = top_per_group(
            graph.members, ["node"], [col("vec_id")], params.k + 1, "rank"
        )
        ids = store(
            first_members.groupBy("node").agg(collect_list("vec_id").alias("ids"))
        )

        sample = staged_queries.frame.orderBy(xxhash64("query_id")).limit(
            params.recall_queries
        )
        sample = stage(sample.withColumn("walk", col("query_id")))
        exact = stage(
            _expand_nodes_to_ids(
                _brute_force_top_k(graph, sample, params.k + 1), ids, sample, params.k
            )
        )
        exact_pairs = broadcast(exact.frame.select("query_id", "vec_id"))

        random_nodes = (
            pmod(xxhash64("walk", lit(n)), lit(max(graph.size, 1))) + 1
            for n in range(params.entry_nodes)
        )
        entry_nodes = when(col("node").isNotNull(), array("node")).otherwise(
            array_distinct(array(*random_nodes))
        )
        starts = walks.frame.join(graph.nodes, "vector", "left").select(
            "walk", "vector", entry_nodes.alias("visit")
        )
        beam, layout = params.beam, _node_dtype(graph)
        fits_in_memory = graph.size * layout.itemsize <= _RESIDENT_BYTES
        run_search = (
            partial(_search_in_memory, layout)
            if fits_in_memory
            else _walked_across_shards
        )
        while True:
            finished = run_search(graph, starts, walks.rows, beam, params.k, store)
            best = finished.select(
                "walk", inline(F.slice("beam", 1, params.k + 1))
            ).withColumn("score", -col("cost"))
            results = checkpoint(
                _expand_nodes_to_ids(best, ids, query_to_walk, params.k)
            )
            recall = (
                results.join(exact_pairs, exact_pairs.columns, "left_semi").count()
                / exact.rows
                if exact.rows
                else 1.0
            )
            if recall >= params.min_recall or beam >= graph.size:
                return SearchResult(results, recall, beam)
            starts, beam = (
                finished.select("walk", "vector", col("beam.node").alias("visit")),
                2 * beam,
            )


def _expand_nodes_to_ids(
    best: DataFrame, ids: Staged, query_to_walk: Staged, k: int
) -> DataFrame:
    """Map each walk's top nodes to each query's top ``k`` rows, ranking one extra row to allow for the self-match."""
    rows = lookup(best.select("walk", "node", "score"), ids, "node").withColumn(
        "vec_id", explode("ids")
    )
    sorted_rows = sort_array(collect_list(struct(-col("score"), "vec_id", "score")))
    ranked = rows.groupBy("walk").agg(F.slice(sorted_rows, 1, k + 1).alias("rows"))
    neighbours = F.slice(
        F.filter("rows", lambda row: row.vec_id != col("query_id")), 1, k
    )
    results = lookup(query_to_walk, ranked, "walk").select(
        "query_id", posexplode(neighbours)
    )
    return results.select(
        "query_id", (col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def _brute_force_top_k(graph: NeighbourGraph, sample: Staged, k: int) -> DataFrame:
    """Return the exact top ``k`` nodes for each sampled walk."""
    dimensions = graph.dimensions

    def score_block(walks: pa.RecordBatch, nodes: Batches) -> Iterator[tuple]:
        queries = to_padded_matrix(walks["vector"], dimensions).astype(np.float64)
        top_k = TopKAccumulator(np.full(len(walks), -np.inf), k)
        for batch in slice_batches(nodes, _PAIRS_AT_ONCE):
            top_k.offer(
                batch["node"].to_numpy(),
                queries @ to_padded_matrix(batch["vector"], dimensions).T,
            )
        yield walks["walk"].take(top_k.probes), top_k.ids, top_k.scores

    schema = "walk bigint, node bigint, score double"
    candidates = block_nested_loop_join(
        sample, graph.nodes.drop("links"), graph.size, score_block, schema
    )
    return top_per_group(candidates, ["walk"], [desc("score"), col("node")], k, "rank")


def _node_dtype(graph: NeighbourGraph) -> np.dtype:
    """Return the dtype of a packed node. ``place`` and ``links`` hold 0-based indices: ``n - 1`` for node ``n``."""
    max_degree = graph.nodes.agg(F.max(F.size("links"))).first()[0] or 1
    return np.dtype(
        [
            ("place", "<i4"),
            vector_field(graph.nodes, graph.dimensions),
            ("links", "<i4", (max_degree,)),
        ]
    )


def _pack_nodes(layout: np.dtype, batches: Batches) -> Iterator[tuple]:
    """Serialise nodes, padding short adjacency lists with index -1, which a walk always treats as visited."""
    for nodes in slice_batches(batches, MAX_CHUNK_BYTES // layout.itemsize + 1):
        vectors, links = (
            to_padded_matrix(nodes[name], *layout[name].shape)
            for name in ("vector", "links")
        )
        yield (
            [
                to_records(
                    layout, nodes["node"].to_numpy() - 1, vectors, links - 1
                ).tobytes()
            ],
        )


def _search_in_memory(
    layout: np.dtype,
    graph: NeighbourGraph,
    starts: DataFrame,
    walks: int,
    beam: int,
    k: int,
    store: StageFn,
) -> DataFrame:
    """Return the final ``beam`` of each walk, replicating the whole graph to every task."""
    num_tasks = max(
        starts.sparkSession.sparkContext.defaultParallelism, walks // _WALKS_PER_TASK
    )
    packs = map_columns(graph.nodes, partial(_pack_nodes, layout), "pack binary")
    replicas = packs.withColumn("block", explode(sequence(lit(0), lit(num_tasks - 1))))
    partitioned = starts.withColumn("block", pmod(xxhash64("walk"), lit(num_tasks)))
    vector_type = starts.schema["vector"].dataType.simpleString()
    schema = f"walk bigint, vector {vector_type}, beam array<struct<cost: double, node: bigint>>"
    return store(
        meet(
            partitioned,
            replicas,
            num_tasks,
            partial(_run_beam_search, layout, graph.size, beam, k),
            schema,
        )
    ).frame


def _run_beam_search(
    layout: np.dtype,
    size: int,
    beam: int,
    k: int,
    starts: pa.RecordBatch,
    packs: Batches,
) -> Iterator[tuple]:
    """Run the same hops as ``_walked_across_shards``, one walk at a time. Packs are unpacked as they arrive."""
    if not size:
        return
    matrix = np.empty(size, layout["vector"])
    links = np.empty(size, layout["links"])
    for nodes in (
        np.frombuffer(pack.as_buffer(), layout)
        for batch in packs
        for pack in batch["pack"]
    ):
        matrix[nodes["place"]], links[nodes["place"]] = nodes["vector"], nodes["links"]

    def search(
        query: np.ndarray, frontier: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        visited = np.append(np.zeros(size, np.bool_), True)
        max_cost = np.inf
        costs = np.empty(0)
        node_idx = np.empty(0, np.int64)
        expanded = np.empty(0, np.bool_)
        while len(frontier) or not expanded.all():
            visited[frontier] = True
            costs = np.append(
                costs, -np.einsum("j,ij->i", query, matrix[frontier].astype(np.float64))
            )
            node_idx = np.append(node_idx, frontier)
            expanded = np.append(expanded, np.zeros(len(frontier), np.bool_))
            top_idx = np.flatnonzero(
                costs <= np.partition(costs, min(beam, len(costs)) - 1)[:beam].max()
            )
            top_idx = top_idx[np.lexsort((node_idx[top_idx], costs[top_idx]))[:beam]]
            costs = costs[top_idx]
            node_idx = node_idx[top_idx]
            expanded = expanded[top_idx]
            neighbours = links[node_idx[~expanded & (costs <= max_cost)]].ravel()
            neighbours = np.sort(neighbours[~visited[neighbours]])
            frontier = neighbours[np.diff(neighbours, prepend=-1) > 0]
            expanded = expanded | (costs <= max_cost)
            max_cost = costs[-1] if len(costs) > k else np.inf
        return costs, node_idx + 1

    for walks in slice_batches([starts], _NODES_AT_ONCE // beam + 1):
        queries = to_padded_matrix(walks["vector"], matrix.shape[1]).astype(np.float64)
        beams = [
            search(query, np.array(nodes) - 1)
            for query, nodes in zip(queries, walks["visit"].to_pylist())
        ]
        entries = pa.StructArray.from_arrays(
            list(map(np.concatenate, zip(*beams))), ["cost", "node"]
        )
        yield walks["walk"], walks["vector"], to_list_array(
            entries, np.array([len(costs) for costs, _ in beams])
        )


def _walked_across_shards(
    graph: NeighbourGraph,
    starts: DataFrame,
    moving: int,
    beam: int,
    k: int,
    store: StageFn,
) -> DataFrame:
    """Search the sharded graph and return each walk's ``beam`` once its ``visit`` frontier is empty.

    A shard returns each visited node's score, plus its links if the score meets the walk's threshold (``floor``), so a
    hop takes one round trip. A node below the threshold can only fill spare beam capacity (``room``); if it does, it is
    visited again.
    """
    empty_beam = array().cast(_ENTRIES)
    best = col("best")
    new_entries = flatten(collect_list("entries")).alias("arrived")
    merged = with_pushdown_barrier(
        best=F.slice(
            sort_array(concat("beam", coalesce("arrived", empty_beam))), 1, beam
        )
    )
    expanded = F.filter(best, lambda entry: entry.links.isNotNull())
    candidates = flatten(
        transform(best, lambda entry: coalesce(entry.links, array(entry.node)))
    )
    next_state = (
        array_except(candidates, expanded.node).alias("visit"),
        transform(
            expanded,
            lambda entry: entry.withField("links", array().cast("array<bigint>")),
        ).alias("beam"),
        when(F.size(best) > k, -element_at(best, -1).cost)
        .otherwise(-math.inf)
        .alias("floor"),
        (beam - F.size(expanded)).alias("room"),
    )
    walks = starts.withColumns(
        {"beam": empty_beam, "floor": lit(-math.inf), "room": lit(beam)}
    )
    finished, is_active = [], F.size("visit") > 0
    while moving or not finished:
        responses = (
            deal_out(_visit_nodes(graph, walks, moving, beam, store), "walk")
            .groupBy("walk")
            .agg(new_entries)
        )
        updated = (
            walks.join(responses, "walk", "full")
            .select("*", merged)
            .select("walk", "vector", *next_state)
        )
        staged = store(
            updated.observe(
                progress := Observation(), count_if(is_active).alias("moving")
            )
        ).frame
        finished.append(staged.filter(~is_active))
        walks = staged.filter(is_active)
        moving = progress.get["moving"]
    return reduce(DataFrame.union, finished)


def _visit_nodes(
    graph: NeighbourGraph, walks: DataFrame, moving: int, beam: int, store: StageFn
) -> DataFrame:
    """Score each walk's frontier nodes on their shards. Hot shards are salted and replicated across several tasks."""
    node_bytes = 4 * graph.dimensions + 1024
    cores = walks.sparkSession.sparkContext.defaultParallelism
    num_tasks = shards = max(cores, math.ceil(graph.size * node_bytes / _SHARD_BYTES))
    vector_type = walks.schema["vector"].dataType.simpleString()
    schema = f"walk bigint, vector {vector_type}, floor double, room int, visit array<bigint>, block bigint"
    visits = map_columns(
        walks.select("walk", "vector", "floor", "room", "visit"),
        partial(_route_to_shards, shards),
        schema,
    )
    nodes = graph.nodes.withColumn("block", col("node") % shards)
    block = col("block")
    num_replicas = col("lanes")
    if moving > _VISITS_PER_TASK:
        routed = store(visits)
        num_tasks += routed.rows // _VISITS_PER_TASK
        replica_counts = stage(
            routed.frame.groupBy(block).agg(
                ceil(count("*") / _VISITS_PER_TASK).alias("lanes")
            )
        )
        # Space a shard's replicas ``num_tasks + 1`` block ids apart so that they map to consecutive tasks.
        salted_block = block + (num_tasks + 1) * pmod(xxhash64("walk"), num_replicas)
        replica_blocks = explode(
            sequence(
                block, block + (num_tasks + 1) * (num_replicas - 1), lit(num_tasks + 1)
            )
        )
        visits = (
            lookup(routed, replica_counts, "block")
            .withColumn("block", salted_block)
            .drop("lanes")
        )
        nodes = (
            lookup(nodes, replica_counts, "block", skewed=False)
            .withColumn("block", replica_blocks)
            .drop("lanes")
        )
    return meet(
        nodes,
        visits,
        num_tasks,
        partial(_answer, graph.dimensions, beam),
        f"walk bigint, entries {_ENTRIES}",
    )


def _slice_by_visit_count(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Slice batches of walks to bound the total number of frontier nodes per slice."""
    for batch in filter(len, batches):
        yield from slice_batches(
            [batch],
            _NODES_AT_ONCE // batch["visit"].value_lengths().to_numpy().max() + 1,
        )


def _route_to_shards(shards: int, batches: Batches) -> Iterator[tuple]:
    """Split each walk's frontier by shard, yielding one row per walk and target shard."""
    for walks in _slice_by_visit_count(batches):
        nodes = walks["visit"].flatten().to_numpy()
        routing_keys = list_parent_indices(walks["visit"]) * shards + nodes % shards
        order = np.argsort(routing_keys)
        unique_keys, counts = np.unique(routing_keys[order], return_counts=True)
        requests = walks.drop_columns("visit").take(unique_keys // shards)
        yield *requests.columns, to_list_array(
            nodes[order], counts
        ), unique_keys % shards


def _answer(
    dimensions: int, beam: int, shard: pa.RecordBatch, visits: Batches
) -> Iterator[tuple]:
    nodes, order = np.unique(shard["node"].to_numpy(), return_index=True)
    matrix = to_padded_matrix(shard["vector"], dimensions)[order].astype(np.float64)
    for walks in _slice_by_visit_count(visits):
        queries, walk_idx = to_padded_matrix(walks["vector"], dimensions).astype(
            np.float64
        ), list_parent_indices(walks["visit"])
        node_idx = np.searchsorted(nodes, walks["visit"].flatten().to_numpy())
        chunks = (
            slice(start, start + _PAIRS_AT_ONCE)
            for start in range(0, len(node_idx), _PAIRS_AT_ONCE)
        )
        scores = np.concatenate(
            [
                np.einsum("ij,ij->i", queries[walk_idx[chunk]], matrix[node_idx[chunk]])
                for chunk in chunks
            ]
        )
        meets_threshold = scores >= walks["floor"].to_numpy()[walk_idx]
        capacity = walks["room"].to_numpy()[walk_idx]
        candidates = np.flatnonzero(meets_threshold | (capacity > 0))
        top_idx, ranks = top_k_per_group(
            walk_idx[candidates], node_idx[candidates], scores[candidates], beam
        )
        top_idx = candidates[top_idx]
        top_idx = top_idx[meets_threshold[top_idx] | (ranks < capacity[top_idx])]
        links = shard["links"].take(
            pa.array(order[node_idx[top_idx]], mask=~meets_threshold[top_idx])
        )
        entries = pa.StructArray.from_arrays(
            [-scores[top_idx], nodes[node_idx[top_idx]], links],
            ["cost", "node", "links"],
        )
        matched_walks, counts = np.unique(walk_idx[top_idx], return_counts=True)
        yield walks["walk"].take(matched_walks), to_list_array(entries, counts)
