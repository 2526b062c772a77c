"""An approximate k-nearest-neighbour graph by inner product, built with NN-descent.

Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity measures", 2011.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    array_repeat,
    array_union,
    col,
    concat,
    exists,
    expr,
    lit,
)

from playloom.functions.vectors import to_list_array
from playloom.llm.batches import Batches, map_columns
from playloom.llm.blocks import slice_batches, meet
from playloom.llm.embeddings import (
    Vectors,
    to_padded_matrix,
    to_records,
    top_k_per_group,
    list_parent_indices,
    select_valid_vectors,
    vector_field,
)
from playloom.operators.joins import lookup
from playloom.operators.ordering import stage_with_row_number
from playloom.operators.staging import checkpoint, with_pushdown_barrier, workspace
from playloom.sources.location import Location
from playloom.sources.manifest import Manifest

# Per-task memory budget for the vectors fetched for one shard's candidate sets.
_FETCHED_BYTES = 64 << 20
_CIRCLES_AT_ONCE = 16
_LINKS_AT_ONCE = 1_000_000

# Edges are shuffled in packs keyed by the source node's shard. A task holds them as the pack's three parallel arrays.
_PACK = "block bigint, nodes array<bigint>, others array<bigint>, scores array<double>"
_Edges = Sequence[np.ndarray]


@dataclass(frozen=True)
class Descent:
    """Each node keeps ``degree`` neighbours. Iteration stops once the fraction replaced is at most ``min_change``."""

    degree: int = 32
    min_change: float = 0.1
    # Random long-range edges that let a search move between clusters.
    far_links: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.degree, self.far_links) < 1 or not 0 <= self.min_change < 1:
            raise ValueError(
                "degree and far_links must be positive, and min_change must lie in 0..1"
            )


@dataclass(frozen=True)
class NeighbourGraph:
    """``nodes`` has columns ``node``, ``vector`` and ``links``; ``members`` maps each ``vec_id`` to its ``node``.

    Duplicate vectors share a node. Nodes are numbered from 1 to ``size``, ordered by their smallest ``vec_id``.
    """

    nodes: DataFrame
    members: DataFrame
    size: int
    dimensions: int
    rounds: int

    def write(self, folder: Location) -> None:
        Manifest(folder).withdraw()
        (folder / "nodes").write(self.nodes)
        (folder / "members").write(self.members)
        Manifest(folder).write(
            {"size": self.size, "dimensions": self.dimensions, "rounds": self.rounds}
        )

    @classmethod
    def read(cls, folder: Location) -> NeighbourGraph:
        metadata = Manifest(folder).read()
        nodes, members = (
            folder.spark.read.parquet((folder / name).path)
            for name in ("nodes", "members")
        )
        return cls(
            nodes, members, metadata["size"], metadata["dimensions"], metadata["rounds"]
        )


def select_searchable_vectors(embeddings: DataFrame) -> Vectors:
    """Select the valid non-zero vectors. A zero vector is equally similar to every vector, so it is excluded."""
    return select_valid_vectors(
        embeddings.filter(exists("embedding", lambda value: value != 0))
    )


def build_graph(embeddings: DataFrame, params: Descent = Descent()) -> NeighbourGraph:
    """Build a neighbour graph from a DataFrame with ``vec_id`` and ``embedding`` columns.

    Nodes start with random neighbours. In each round, a node's forward and reverse neighbours form its candidate set.
    The sets are joined to their vectors, the candidates in each are scored pairwise (the local join), and every node
    keeps its top-scoring neighbours. The final graph links a node to its neighbours, its nearest reverse neighbours,
    a few random nodes, and the next node by number, so that every node is reachable.

    Duplicate vectors collapse into one node, and a candidate set has at most twice ``degree`` members, so neither
    heavily duplicated vectors nor hub nodes cause task skew.

    A row is dropped if its id or vector is null, a component is null or not finite, or all components are zero. Short
    vectors are zero-padded. Duplicate ids are deduplicated, keeping the greatest vector. Extra columns are ignored,
    and empty input produces an empty graph.
    """
    vectors = select_searchable_vectors(embeddings)
    spark = embeddings.sparkSession
    with workspace(spark, "descent") as store:
        distinct_vectors = store(
            vectors.frame.groupBy("vector").agg(F.min("vec_id").alias("first_id"))
        ).frame
        points = stage_with_row_number(distinct_vectors, ["first_id"], "node")
        members = checkpoint(
            lookup(vectors.frame, points, "vector").select("node", "vec_id")
        )
        size = points.rows
        degree = max(min(params.degree, points.rows - 1), 0)
        # A shard fetches one vector per candidate, capped at the total number of vectors.
        min_shards = (
            math.ceil(2 * degree * budget_ratio)
            if (budget_ratio := size * 4 * vectors.dimensions / _FETCHED_BYTES) > 1
            else 1
        )
        num_shards = max(
            spark.sparkContext.defaultParallelism,
            min_shards,
            size * degree // _LINKS_AT_ONCE,
        )

        graph = points.frame.select(
            "node",
            "vector",
            _sample_random_neighbours(size, degree, params.seed).alias("neighbours"),
        )
        initial_columns = {
            "scores": array_repeat(lit(-math.inf), degree),
            "fresh": array_repeat(lit(True), degree),
        }
        graph, num_changed = (
            store(graph.withColumns(initial_columns)).frame,
            size * degree,
        )
        current_round = _DescentRound(
            0, num_shards, degree, vectors.dimensions, params.seed
        )
        while num_changed > params.min_change * size * degree:
            current_round, observation = (
                replace(current_round, number=current_round.number + 1),
                Observation(),
            )
            updated_graph = current_round.improved(
                graph, store(current_round.circles(graph)).frame
            )
            changed_metric = F.sum(F.size(array_remove("fresh", False))).alias(
                "changed"
            )
            graph, num_changed = (
                store(updated_graph.observe(observation, changed_metric)).frame,
                observation.get["changed"],
            )

        random_links = _sample_random_neighbours(
            size, min(params.far_links, degree), params.seed + 1
        )
        links = array_distinct(
            concat(
                "neighbours", "followers", random_links, array(col("node") % size + 1)
            )
        )
        with_reverse_edges = current_round.with_followers(
            graph.select("node", "vector", "neighbours", col("scores").alias("merits"))
        )
        nodes = checkpoint(
            with_reverse_edges.select("node", "vector", links.alias("links"))
        )
    return NeighbourGraph(
        nodes, members, size, vectors.dimensions, current_round.number
    )


def _sample_random_neighbours(size: int, count: int, seed: int) -> Column:
    """Sample ``count`` distinct other nodes, one from each equal stratum of the ids after the node, wrapping around."""

    def build_sample_expr(stratum: int) -> str:
        start, end = (bound * (size - 1) // count for bound in (stratum, stratum + 1))
        return f"(node + {start} + pmod(xxhash64(node, {stratum}, {seed}), {end - start})) % {size} + 1"

    return expr(f"array({', '.join(map(build_sample_expr, range(count)))})").cast(
        "array<bigint>"
    )


@dataclass(frozen=True)
class _DescentRound:
    """One NN-descent round over nodes with parallel arrays of ``neighbours``, ``scores`` and ``fresh`` flags."""

    number: int
    shards: int
    degree: int
    dimensions: int
    seed: int

    def circles(self, graph: DataFrame) -> DataFrame:
        """Build each node's candidate set, ``members``.

        The first ``newcomers`` entries were added in the previous round; the rest have already been compared.
        """
        jitter = f"pmod(xxhash64(node, other, {self.seed}, {self.number}), {1 << 32}) / {1 << 32}"
        priorities = expr(
            f"zip_with(neighbours, fresh, (other, is_fresh) -> int(is_fresh) + {jitter})"
        ).alias("merits")
        new_neighbours = F.filter("neighbours", lambda _, i: col("merits")[i] >= 1)
        new_reverse_neighbours = F.filter(
            "followers", lambda _, i: col("follower_merits")[i] >= 1
        )
        candidates = array_union("fresh", concat("neighbours", "followers"))
        return (
            self.with_followers(graph.select("node", "neighbours", priorities))
            .select(
                "*",
                with_pushdown_barrier(
                    fresh=array_union(new_neighbours, new_reverse_neighbours)
                ),
            )
            .select(
                self._shard(),
                candidates.alias("members"),
                F.size("fresh").alias("newcomers"),
            )
            .filter("newcomers > 0")
        )

    def with_followers(self, graph: DataFrame) -> DataFrame:
        """Add each node's reverse neighbours as ``followers``, keeping the top ``degree`` by ``merits``."""
        reverse_edges = map_columns(
            graph.select("node", "neighbours", "merits"), self._turn_round, _PACK
        )
        schema = f"{graph.schema.toNullable().toDDL()}, followers array<bigint>, follower_merits array<double>"
        return meet(
            graph.select("*", self._shard()),
            reverse_edges,
            self.shards,
            self._choose_followers,
            schema,
        )

    def improved(self, graph: DataFrame, candidate_sets: DataFrame) -> DataFrame:
        """Run the local join on every candidate set and return the updated graph.

        Each vector is shuffled once to each shard that needs it, in one binary pack per source and destination shard.
        """
        dtype = np.dtype(
            [("node", "<i8"), ("floor", "<f8"), vector_field(graph, self.dimensions)]
        )
        requests = map_columns(
            candidate_sets,
            self._request,
            "block bigint, asker bigint, nodes array<bigint>",
        )
        sharded_vectors = graph.select(
            "node", "vector", array_min("scores").alias("floor"), self._shard()
        )
        fetched = meet(
            sharded_vectors,
            requests,
            self.shards,
            partial(self._supply, dtype),
            "block bigint, pack binary",
        )
        proposals = meet(
            fetched, candidate_sets, self.shards, partial(self._introduce, dtype), _PACK
        )
        return meet(
            graph.select("*", self._shard()),
            proposals,
            self.shards,
            self._adopt,
            graph.schema.toDDL(),
        )

    def _shard(self) -> Column:
        return (col("node") % self.shards).alias("block")

    def _turn_round(self, batches: Batches) -> Iterator[tuple]:
        forward_edges = (_extract_edges(batch, "merits") for batch in batches)
        return self._packs(
            (dst, src, priorities) for src, dst, priorities in forward_edges
        )

    def _choose_followers(
        self, shard: pa.RecordBatch, packs: Batches
    ) -> Iterator[tuple]:
        shard, links = shard.sort_by("node"), _extract_edges(shard[:0], "merits")
        for incoming in _coalesce_edge_batches(map(_unpack_edges, packs)):
            links = self._best(_concat_edges([links, incoming]))
        counts = np.diff(
            np.searchsorted(links[0], shard["node"].to_numpy()), append=len(links[0])
        )
        yield *shard.columns, to_list_array(links[1], counts), to_list_array(
            links[2], counts
        )

    def _request(self, candidate_sets: Batches) -> Iterator[tuple]:
        """Yield the nodes to fetch, grouped by owning shard and requesting shard (``asker``)."""
        requests = (
            (
                batch["block"].to_numpy()[list_parent_indices(batch["members"])],
                batch["members"].flatten().to_numpy(),
            )
            for batch in candidate_sets
        )
        for requesters, nodes in _coalesce_edge_batches(requests):
            local_ids, owners = np.divmod(nodes, self.shards)
            stride = local_ids.max() + 1
            keys = np.sort((owners * self.shards + requesters) * stride + local_ids)
            shard_pairs, local_ids = np.divmod(
                keys[np.diff(keys, prepend=-1) > 0], stride
            )
            distinct_pairs, counts = np.unique(shard_pairs, return_counts=True)
            yield *np.divmod(distinct_pairs, self.shards), to_list_array(
                local_ids * self.shards + shard_pairs // self.shards, counts
            )

    def _supply(
        self, dtype: np.dtype, shard: pa.RecordBatch, requests: Batches
    ) -> Iterator[tuple]:
        """Yield one pack of deduplicated node records per requesting shard."""
        shard = shard.sort_by("node")
        nodes = shard["node"].to_numpy()
        request_masks = defaultdict(partial(np.zeros, len(shard), np.bool_))
        records = to_records(
            dtype,
            nodes,
            shard["floor"].to_numpy(),
            to_padded_matrix(shard["vector"], self.dimensions),
        )
        for batch in requests:
            for requester, requested_nodes in zip(
                batch["asker"].to_pylist(), batch["nodes"]
            ):
                request_masks[requester][
                    nodes.searchsorted(requested_nodes.values.to_numpy())
                ] = True
        for requester, mask in request_masks.items():
            yield [requester], [records[mask].tobytes()]

    def _introduce(
        self, dtype: np.dtype, fetched: pa.RecordBatch, candidate_sets: Batches
    ) -> Iterator[tuple]:
        """Score the pairs in each candidate set and propose edges that outscore the source node's worst neighbour.

        In the first round no neighbour has a score yet, so only a node's best match in each set is proposed.
        """
        records = np.concatenate(
            [np.frombuffer(pack.as_buffer(), dtype) for pack in fetched["pack"]]
        )
        nodes, order = np.unique(records["node"], return_index=True)
        matrix = records["vector"]
        min_scores = records["floor"][order]

        def propose_edges(batch: pa.RecordBatch) -> _Edges:
            sizes = batch["members"].value_lengths().to_numpy()
            slots = np.arange(sizes.max())
            indices = np.searchsorted(
                nodes, to_padded_matrix(batch["members"], len(slots))
            )
            is_padding = slots >= sizes[:, None]
            vectors = matrix[order[indices]].astype(np.float64)
            scores = vectors @ vectors.transpose(0, 2, 1)
            scores += np.where(is_padding, -np.inf, 0)[:, None, :]
            scores[:, slots, slots] = -np.inf
            thresholds = (
                np.nextafter(scores.max(axis=2), -np.inf)
                if self.number == 1
                else min_scores[indices]
            )
            hits = np.flatnonzero(
                scores > np.where(is_padding, np.inf, thresholds)[:, :, None]
            )
            set_index, src_slot, dst_slot = np.unravel_index(hits, scores.shape)
            is_new = (
                np.minimum(src_slot, dst_slot)
                < batch["newcomers"].to_numpy()[set_index]
            )
            return (
                *(
                    nodes[indices[set_index, slot][is_new]]
                    for slot in (src_slot, dst_slot)
                ),
                scores.ravel()[hits[is_new]],
            )

        return self._packs(
            map(propose_edges, slice_batches(candidate_sets, _CIRCLES_AT_ONCE))
        )

    def _adopt(self, shard: pa.RecordBatch, packs: Batches) -> Iterator[tuple]:
        """Merge current and proposed neighbours, keeping the top ``degree`` per node. A current neighbour that is
        proposed again is marked ``fresh`` only if it came from the random initialisation and had no score yet.
        """
        shard = shard.sort_by("node")
        links = [
            *_extract_edges(shard, "scores"),
            np.zeros(len(shard) * self.degree, np.bool_),
        ]
        for incoming in _coalesce_edge_batches(map(_unpack_edges, packs)):
            is_scored = np.isfinite(links[2])
            proposed = [*incoming, np.ones(len(incoming[0]), np.bool_)]
            links = self._best(
                _concat_edges(
                    [
                        _take_edges(links, is_scored),
                        proposed,
                        _take_edges(links, ~is_scored),
                    ]
                )
            )
        lengths = np.full(len(shard), self.degree)
        yield shard["node"], shard["vector"], *(
            to_list_array(values, lengths) for values in links[1:]
        )

    def _best(self, links: _Edges) -> _Edges:
        """Deduplicate edges, keeping the first occurrence, and return the top ``degree`` per node in node order."""
        src_codes = pc.dictionary_encode(links[0]).indices.to_numpy()
        dst = links[1]
        links = _take_edges(
            links, np.unique(src_codes * (dst.max() + 1) + dst, return_index=True)[1]
        )
        return _take_edges(links, top_k_per_group(*links[:3], self.degree)[0])

    def _packs(self, batches: Iterable[_Edges]) -> Iterator[tuple]:
        """Pack edges by shard. A map-side top-k per node limits how many edges each task sends to a hub node."""
        for links in map(self._best, _coalesce_edge_batches(batches)):
            links = _take_edges(
                links, np.argsort(links[0] % self.shards, kind="stable")
            )
            shard_ids, counts = np.unique(links[0] % self.shards, return_counts=True)
            yield shard_ids, *(to_list_array(values, counts) for values in links)


def _extract_edges(rows: pa.RecordBatch, scores: str) -> _Edges:
    nodes = rows["node"].to_numpy()[list_parent_indices(rows["neighbours"])]
    return (
        nodes,
        rows["neighbours"].flatten().to_numpy(),
        rows[scores].flatten().to_numpy(),
    )


def _unpack_edges(packs: pa.RecordBatch) -> _Edges:
    return [column.flatten().to_numpy() for column in packs.columns]


def _take_edges(links: _Edges, indexer: np.ndarray) -> _Edges:
    return [values[indexer] for values in links]


def _concat_edges(batches: Iterable[_Edges]) -> _Edges:
    return list(map(np.concatenate, zip(*batches)))


def _coalesce_edge_batches(batches: Iterable[_Edges]) -> Iterator[_Edges]:
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (count := count + len(batch[0])) >= _LINKS_AT_ONCE:
            yield _concat_edges(buffer)
            buffer, count = [], 0
    if count:
        yield _concat_edges(buffer)
