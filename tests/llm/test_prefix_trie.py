"""Prefix trie tests. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from playloom.llm import prefix_trie
from playloom.llm.corpus import SCHEMAS
from playloom.llm.prefix_trie import build_trie, join_node_turns, with_end_digests
from playloom.operators.staging import deal_out
from playloom.sources.tables import create_small_table
from tests.helpers import assert_rows, collect_dicts, collect_sorted_tuples
from tests.llm.samples import (
    random_words,
    text_from,
    with_conflicting_columns,
    words_of,
)

COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_words",
    "ends_sha256",
)


def turn_table(spark, conversations):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return create_small_table(
        spark, random.Random(0).sample(rows, len(rows)), SCHEMAS["conversations"]
    )


def brute_force(conversations):
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for prefix, ids in members.items():
        depth, subtree = len(prefix), [
            path for path in members if path[: len(prefix)] == prefix
        ]
        leaves = sum(
            all(len(conversations[conv_id]) == len(path) for conv_id in members[path])
            for path in subtree
        )
        saved_words = sum(
            (len(members[path]) - 1) * len(words_of(path[-1][1]))
            for path in subtree
            if path
        )
        ends = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == depth
        )
        parent = members[prefix[:-1]][0] if prefix else None
        children = sum(len(path) == depth + 1 for path in subtree)
        yield ids[0], depth, parent, len(
            ids
        ), children, leaves, saved_words, hashlib.sha256(ends.encode()).hexdigest()


def random_conversations(seed, count):
    rng = random.Random(seed)
    turns = [("user", "hi"), ("bot", "hi"), ("user", "two\twords"), ("bot", "")]
    ids = rng.sample(range(-500, 5000), count)
    return {
        conv_id: rng.choices(turns, (8, 2, 1, 1), k=rng.randint(1, 8))
        for conv_id in ids
    }


@pytest.mark.parametrize("capacity", [1, 5, 1000])
def test_trie_matches_brute_force_at_any_capacity(
    spark, many_partitions, monkeypatch, capacity
):
    monkeypatch.setattr(prefix_trie, "_IDS_PER_PIECE", 3)
    conversations = random_conversations(capacity, 300)
    trie = build_trie(turn_table(spark, conversations), capacity=capacity)
    assert_rows(with_end_digests(trie).select(*COLUMNS), brute_force(conversations))


def test_long_hot_prefix_and_hot_conversation_are_split_in_few_rounds(
    spark, as_if_huge, monkeypatch
):
    def deal_out_spy(paths, key):
        group_sizes.extend(
            size for _, size in collect_sorted_tuples(paths.groupBy(key).count())
        )
        return deal_out(paths, key)

    prefix = [("user", f"step {n}") for n in range(25)]
    group_sizes = []
    conversations = {n: [*prefix, ("bot", f"answer {n}")] for n in range(100)}
    conversations |= {100 + n: prefix[: n + 1] for n in range(25)} | {
        200 + n: [("user", "hi")] for n in range(100)
    }
    monkeypatch.setattr(prefix_trie, "deal_out", deal_out_spy)
    monkeypatch.setattr(
        prefix_trie, "lookup", lookup_spy := mock.Mock(wraps=prefix_trie.lookup)
    )
    trie = build_trie(turn_table(spark, conversations), capacity=10)
    assert_rows(with_end_digests(trie).select(*COLUMNS), brute_force(conversations))
    assert max(group_sizes) <= 10
    assert (trie.nodes.filter("is_head").count(), lookup_spy.call_count) == (26, 4)


def test_conversations_can_be_reconstructed_from_stored_turns(spark):
    conversations = random_conversations("round trip", 100)
    turns = turn_table(spark, conversations)
    trie = build_trie(turns)
    nodes = {
        node["node_id"]: node for node in collect_dicts(join_node_turns(trie, turns))
    }

    def rebuild(node):
        return (
            [*rebuild(nodes[node["parent_id"]]), (node["role"], node["text"])]
            if node["depth"]
            else []
        )

    assert {
        conv_id: rebuild(nodes[node_id])
        for conv_id, node_id in collect_sorted_tuples(trie.ends)
    } == conversations


def test_handles_edge_case_rows(spark):
    long_text = text_from(random_words("long", 120_000))
    rows = [
        *[
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, None, None, None),
            (1, 0, "bot", "z"),
            (1, 0, "user", "a"),
        ],
        *[(2, -5, "", ""), (2, 7, "bot", "z"), (2, 8, "user", "a")],
        *[
            (-(2**63), 0, "ab", "c"),
            (2**63 - 1, 0, "a", "bc"),
            (3, 0, "1:a", "b"),
            (None, 0, "user", "no id"),
        ],
        *[
            (4, 0, "user", long_text),
            (5, 3, "user", long_text),
            (5, 4, "user", "Ünï cödé \x0b🎵"),
        ],
    ]
    conversations = {6: []}
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is not None, row[1], row[2], row[3])
    ):
        if conv_id is not None:
            conversations.setdefault(conv_id, []).append((role or "", text or ""))
    turns = with_conflicting_columns(
        create_small_table(spark, rows, SCHEMAS["conversations"])
    ).withColumn("path", lit(1))
    trie = build_trie(
        turns, create_small_table(spark, [(6,), (6,), (1,), (None,)], "conv_id int")
    )
    assert_rows(with_end_digests(trie).select(*COLUMNS), brute_force(conversations))


def test_handles_two_very_long_conversations(spark):
    turns = spark.range(40_001).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "'a b' AS text"
    )
    root = (
        build_trie(turns)
        .nodes.filter("depth = 0")
        .select("n_convs", "n_children", "n_leaves", "saved_words")
    )
    assert_rows(root, [(2, 1, 1, 40_000)])


def test_handles_empty_input(spark):
    assert with_end_digests(build_trie(turn_table(spark, {}))).count() == 0
