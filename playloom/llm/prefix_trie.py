"""Build a prefix trie over conversation turns using the burst trie algorithm.

Heinz, Zobel and Williams, "Burst tries: a fast, efficient data structure for string keys", 2002.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate, groupby, takewhile
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    lit,
    octet_length,
    regexp_count,
    row_number,
    sha2,
    size,
    sort_array,
    substring,
    unhex,
    xxhash64,
)

from playloom.functions.columns import record
from playloom.llm.batches import Batches, map_records, limit_batch_size
from playloom.llm.corpus import WORD_PATTERN, text_or_empty
from playloom.operators.joins import lookup
from playloom.operators.staging import (
    StageFn,
    checkpoint,
    deal_out,
    get_shuffle_partitions,
    stage,
    workspace,
)

CONTAINER_CAPACITY = 100_000

_LEAST_CAPACITY = 16
_ID_BYTES = 16
_IDS_PER_PIECE = 10_000
_NODE = "node_id binary, parent_id binary, depth bigint, is_head boolean, n_words bigint, conv_id bigint"
_TOTALS = ("n_convs", "n_children", "n_leaves", "saved_words")


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation trie. ``nodes`` has one row per prefix; ``ends`` maps each ``conv_id`` to its last ``node_id``.

    ``node_id`` is a hash of the prefix's turns, so it is stable across runs. A node's members are the conversations
    that start with that prefix, and its subtree includes the node itself. The other node columns are:

    - ``depth`` and ``parent_id``: 0 and null for the root.
    - ``conv_id`` and ``parent_conv_id``: the minimum member ID of the node and of its parent.
    - ``n_convs``, ``n_children`` and ``n_leaves``: the number of members, children and leaves in the subtree.
    - ``n_words``: the word count of the last turn.
    - ``saved_words``: the number of words saved in the subtree by storing each shared turn once.
    - ``is_head``: whether the node's container was burst.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    capacity: int = CONTAINER_CAPACITY,
) -> PrefixTrie:
    """Build a trie from ``conv_id``, ``turn``, ``role`` and ``text`` rows. ``conv_ids`` can add empty conversations.

    Each conversation is encoded as a path of node IDs, at 20 bytes per turn regardless of text length, and the paths
    are deduplicated. All paths start in one container under the root. A container with more than ``capacity`` paths,
    or enough to skew its partition, bursts into a head node with one container per next turn. The remaining containers
    are distributed across partitions, sorted and scanned to produce their nodes and partial aggregates for their
    ancestor heads. This avoids task skew even if a third of all conversations share a first turn, a long prefix or
    their entire content.

    Turns are ordered by ``turn`` (nulls first), then by role and text; a duplicate row counts as another turn. A null
    role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Extra columns are ignored. If there
    are no conversations, the trie has no nodes, not even a root.
    """
    spark = turns.sparkSession
    with workspace(spark, "prefix-trie") as store, limit_batch_size(spark):
        paths = _build_paths(_clean_turns(turns), conv_ids, store)
        ends = checkpoint(
            paths.select("conv_id", element_at("path", -1).alias("node_id"))
        )
        min_conv_id = F.min("conv_id").alias("conv_id")
        copies = count("*").alias("copies")
        distinct_paths = store(paths.groupBy("path", "words").agg(min_conv_id, copies))
        skew_threshold = max(
            distinct_paths.rows // (2 * get_shuffle_partitions(turns)), _LEAST_CAPACITY
        )
        assigned_paths = _burst_containers(
            distinct_paths.frame, min(capacity, skew_threshold), store
        )
        # A container is identified by its head node and the next turn.
        assigned_paths = assigned_paths.withColumn(
            "container", xxhash64(F.slice("path", 1, size("heads") + 1))
        )
        sorted_paths = deal_out(assigned_paths, "container").sortWithinPartitions(
            "container", "path"
        )
        schema = ", ".join(
            [_NODE, *(f"{name} bigint" for name in (*_TOTALS, "parent_conv_id"))]
        )
        nodes = checkpoint(
            map_records(
                sorted_paths.select("conv_id", "copies", "path", "words", "heads"),
                _sweep_sorted_paths,
                schema,
            )
        )
    head_partials = nodes.filter("is_head").groupBy(
        [name for name in nodes.columns if name not in _TOTALS]
    )
    heads = head_partials.agg(*(F.sum(name).alias(name) for name in _TOTALS))
    return PrefixTrie(nodes.filter("not is_head").unionByName(heads), ends)


def join_node_turns(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Join each node to the ``role`` and ``text`` of its last turn, so that each shared turn appears once."""
    depth = (
        row_number()
        .over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
        .alias("depth")
    )
    return trie.nodes.join(
        _clean_turns(turns).select("conv_id", depth, "role", "text"),
        ["conv_id", "depth"],
        "left",
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256`` to each node: a checksum of the sorted, comma-separated IDs of conversations ending there.

    SHA-256 must be computed sequentially, so the IDs are sorted and concatenated into chunks in parallel, and only
    the chunks are streamed through the hashing task.
    """

    def compute_digests(batches: Batches) -> Iterator[tuple]:
        for node_id, node_chunks in groupby(_rows(batches), itemgetter(0)):
            digest = hashlib.sha256(next(node_chunks)[1].encode())
            for _, ids in node_chunks:
                digest.update(f",{ids}".encode())
            yield node_id, digest.hexdigest()

    ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
    chunks = (
        trie.ends.repartitionByRange("node_id", "conv_id")
        .sortWithinPartitions("node_id", "conv_id")
        .withColumn(
            "piece", expr(f"monotonically_increasing_id() div {_IDS_PER_PIECE}")
        )
        .groupBy("node_id", "piece")
        .agg(ids.alias("ids"))
    )
    sorted_chunks = (
        chunks.repartition("node_id")
        .sortWithinPartitions("node_id", "piece")
        .select("node_id", "ids")
    )
    hashed = trie.nodes.join(
        map_records(
            sorted_chunks, compute_digests, "node_id binary, ends_sha256 string"
        ),
        "node_id",
        "left",
    )
    return hashed.fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])


def _clean_turns(turns: DataFrame) -> DataFrame:
    role = text_or_empty("role").alias("role")
    text = text_or_empty().alias("text")
    return turns.select(col("conv_id").cast("bigint"), "turn", role, text).dropna(
        subset="conv_id"
    )


def _rows(batches: Batches) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def _build_paths(
    turns: DataFrame, conv_ids: DataFrame | None, store: StageFn
) -> DataFrame:
    """Return each conversation's ``path`` of node IDs from the root, with per-node word counts in ``words``.

    Texts are hashed map-side. They are shuffled only for conversations that need them to break ties in turn order.
    """
    content_hash = unhex(
        sha2(concat_ws(":", octet_length("role"), "role", "text"), 256)
    )
    turn_fields = {
        "turn_id": substring(content_hash, 1, _ID_BYTES),
        "words": regexp_count("text", lit(WORD_PATTERN)),
    }

    def hash_prefixes(batches: Batches) -> Iterator[tuple]:
        for conv_id, has_ties, turn_ids, word_counts in _rows(batches):
            yield conv_id, has_ties, list(
                accumulate(turn_ids, _child_id, initial=bytes(_ID_BYTES))
            ), [0, *word_counts]

    def aggregate_paths(steps: DataFrame) -> DataFrame:
        ordered = steps.groupBy("conv_id").agg(
            sort_array(collect_list("step")).alias("steps")
        )
        has_ties = (size(array_distinct("steps.turn")) < size("steps")).alias("tied")
        schema = "conv_id bigint, tied boolean, path array<binary>, words array<int>"
        return store(
            map_records(
                ordered.select("conv_id", has_ties, "steps.turn_id", "steps.words"),
                hash_prefixes,
                schema,
            )
        ).frame

    steps = turns.select(
        "conv_id", record(turn=col("turn"), **turn_fields).alias("step")
    )
    if conv_ids is not None:
        steps = steps.unionByName(
            conv_ids.select(col("conv_id").cast("bigint")).dropna(),
            allowMissingColumns=True,
        )
    paths = aggregate_paths(steps)
    if (tied_conv_ids := stage(paths.filter("tied").select("conv_id"))).rows:
        step = record(
            turn=col("turn"), role=col("role"), text=col("text"), **turn_fields
        ).alias("step")
        steps_with_text = lookup(turns, tied_conv_ids, "conv_id", wide=True).select(
            "conv_id", step
        )
        paths = paths.filter("not tied").union(aggregate_paths(steps_with_text))
    return paths.drop("tied")


def _child_id(parent_id: bytes, turn_id: bytes) -> bytes:
    return hashlib.blake2b(parent_id + turn_id, digest_size=_ID_BYTES).digest()


def _burst_containers(paths: DataFrame, capacity: int, store: StageFn) -> DataFrame:
    """Burst oversized containers and add ``heads``: the minimum ``conv_id`` of each head on the path, root first.

    Only paths in oversized containers continue to the next iteration. The lookahead doubles on each iteration, so a
    hot prefix of ``n`` turns is burst in about ``log n`` iterations.
    """
    pending = paths.withColumn("heads", array().cast("array<bigint>"))
    completed = []
    depth, lookahead = 0, 2
    while True:
        steps = pending.select(
            "conv_id", explode(F.slice("path", depth + 1, lookahead)).alias("node_id")
        )
        containers = steps.groupBy("node_id").agg(
            count("*").alias("paths"), F.min("conv_id").alias("first")
        )
        if not (
            oversized := stage(containers.filter(col("paths") > max(capacity, 1)))
        ).rows:
            return reduce(DataFrame.unionByName, completed, pending)
        # A child's minimum conv_id is never less than its parent's, so sorting orders the heads by depth.
        min_conv_ids = sort_array(collect_list("first")).alias("firsts")
        joined = pending.join(
            lookup(steps, oversized, "node_id").groupBy("conv_id").agg(min_conv_ids),
            "conv_id",
            "left",
        )
        heads = concat("heads", coalesce("firsts", array()))
        updated = store(joined.withColumn("heads", heads).drop("firsts")).frame
        depth = depth + lookahead
        lookahead = 2 * lookahead
        is_pending = (size("heads") == depth) & (size("path") > depth)
        completed.append(updated.filter(~is_pending))
        pending = updated.filter(is_pending)


@dataclass
class _OpenNode:
    """A node on the traversal stack. For a head node, ``head`` is its minimum ``conv_id`` across all partitions."""

    node_id: bytes
    n_words: int
    head: int | None
    first: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_words: int = 0
    # Rows of completed children, buffered until this node's minimum conv_id is known.
    children: list[tuple] = field(default_factory=list)


def _sweep_sorted_paths(batches: Batches) -> Iterator[tuple]:
    """Yield trie nodes from sorted paths. A node is complete at the first path that doesn't pass through it.

    Totals for head nodes are partial aggregates over these paths only. The partial containing the head's minimum
    ``conv_id`` counts it as a child of its parent and excludes its one stored copy from ``saved_words``.
    """
    stack: list[_OpenNode] = []

    def pop_to_depth(depth: int) -> Iterator[tuple]:
        while len(stack) > depth:
            node = stack.pop()
            is_head = node.head is not None
            parent = stack[-1] if stack else None
            conv_id = node.head if is_head else node.first
            has_min_conv_id = node.first == conv_id
            node.saved_words += (node.n_convs - has_min_conv_id) * node.n_words
            node.n_leaves += not (is_head or node.n_children)
            yield from ((*child, conv_id) for child in node.children)
            totals = node.n_convs, node.n_children, node.n_leaves, node.saved_words
            row = (
                node.node_id,
                parent and parent.node_id,
                len(stack),
                is_head,
                node.n_words,
                conv_id,
                *totals,
            )
            if parent and parent.head is None:
                parent.children.append(row)
            else:
                yield *row, parent and parent.head
            if parent:
                parent.first = min(parent.first, node.first)
                parent.n_convs += node.n_convs
                parent.n_children += has_min_conv_id
                parent.n_leaves += node.n_leaves
                parent.saved_words += node.saved_words

    for conv_id, copies, path, word_counts, heads in _rows(batches):
        common_prefix_len = len(
            list(takewhile(lambda pair: pair[0].node_id == pair[1], zip(stack, path)))
        )
        yield from pop_to_depth(common_prefix_len)
        for depth in range(common_prefix_len, len(path)):
            stack.append(
                _OpenNode(
                    path[depth],
                    word_counts[depth],
                    heads[depth] if depth < len(heads) else None,
                    conv_id,
                )
            )
        stack[-1].first = min(stack[-1].first, conv_id)
        stack[-1].n_convs += copies
    yield from pop_to_depth(0)
