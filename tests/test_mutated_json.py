"""Fuzz tests that compare the post and relations parsers with a Python reference on randomly mutated JSON."""

import json
import math
import random
import re

import pytest

from playloom.operators.entities import parse_lines
from playloom.operators.feedback import normalize_posts
from playloom.operators.relations import parse_sessions, explode_playlist_tracks
from playloom.sources.tables import create_small_table
from playloom.sources.vocab_json import read_vocabulary_objects
from tests.helpers import assert_rows, at, collect_dicts, table

FRAGMENTS = ["", "", *'"{}[],: 0-.e+\t', "null", "NaN", "1e400"]
VALUES = [
    "null",
    "true",
    "[]",
    "{}",
    '""',
    "[[1]]",
    "1.0",
    "1e2",
    '"1e2"',
    '" 5"',
    "1e400",
    "9" * 20,
    '["1",2]',
]
RELATIONS = {
    "subjects": [{"type": "user", "id": 3}],
    "objects": [{"type": "track", "id": 4}] * 2,
    "note": None,
}


def generate_mutations(document, num_iterations=3000):
    rng, text = random.Random(0), json.dumps(document)
    value_matches = list(re.finditer(r'(?<=: )("[^"]*"|[\d.]+|\[[^\[\]{}]*\])', text))
    for _ in range(num_iterations):
        value_match = rng.choice(value_matches)
        offset = rng.randrange(len(text))
        yield text[: value_match.start()] + rng.choice(VALUES) + text[
            value_match.end() :
        ]
        yield text[:offset] + rng.choice(FRAGMENTS) + text[offset + rng.randrange(3) :]


def parse_or_none(parser, value):
    try:
        return parser(value)
    except (AssertionError, AttributeError, LookupError, TypeError, ValueError):
        return None


def integer(value):
    assert (
        type(value) in (int, str)
        and re.fullmatch(r"[+-]?\d+", str(value))
        and abs(int(value)) < 2**63
    )
    return int(value)


def number(value):
    assert type(value) is not bool and math.isfinite(float(value))
    return float(value)


def read_post(text):
    post = json.loads(text, parse_constant=int)
    assert isinstance(post["session_id"], str) and isinstance(
        post["prefix_track_ids"], list
    )
    assert isinstance(post.get("playratios"), list | None) and isinstance(
        post.get("source"), str | None
    )
    tracks = list(map(integer, post["prefix_track_ids"]))
    ratios = list(map(number, post.get("playratios") or []))
    return (
        integer(post["user_id"]),
        tracks,
        ratios if len(ratios) == len(tracks) else [1.0] * len(tracks),
    )


def read_session(text):
    relations = json.loads(text, parse_constant=int)
    user = [
        subject for subject in relations["subjects"] if subject.get("type") == "user"
    ][0]
    tracks = [
        {
            "track_id": integer(entry["id"]),
            "playtime": (
                0.0
                if entry.get("playtime") in (None, "")
                else number(entry["playtime"])
            ),
            "playratio": parse_or_none(number, entry.get("playratio", 1)),
        }
        for entry in relations["objects"]
        if entry.get("type") == "track"
        and str(entry.get("id")) not in ("None", "", "0")
    ]
    assert len(tracks) >= 2
    return integer(user["id"]), tracks


def test_normalize_posts_matches_python_reference(spark):
    post = {
        "session_id": "a",
        "user_id": 1,
        "prefix_track_ids": [1, 2],
        "playratios": [0.5, 1],
        "source": "s",
    }
    payloads = sorted(set(generate_mutations(post)))
    rows = collect_dicts(
        normalize_posts(
            table(
                spark,
                "feedback_posts",
                [(n, at(0), text) for n, text in enumerate(payloads)],
            )
        )
    )
    assert len(rows) == len(payloads)
    for row in rows:
        text = payloads[row["arrival_seq"]]
        actual = (
            (row["user_id"], row["prefix_track_ids"], row["playratios"])
            if row["accepted"]
            else None
        )
        assert actual == parse_or_none(read_post, text), text


def test_parse_sessions_matches_python_reference(spark):
    tracks = [
        {"type": "track", "id": 4, "playtime": 8, "playratio": 0.5},
        {"type": "track", "id": 5},
    ] * 2
    payloads = sorted(
        set(
            generate_mutations(
                {"subjects": [{"type": "user", "id": 3}], "objects": tracks}
            )
        )
    )
    rows = collect_dicts(
        parse_sessions(
            table(
                spark, "raw_sessions", [(n, 0, text) for n, text in enumerate(payloads)]
            )
        )
    )
    assert len(rows) == len(payloads)
    for row in rows:
        text = payloads[int(row["session_id"])]
        assert (
            None if row["reject_reason"] else (row["user_id"], row["tracks"])
        ) == parse_or_none(read_session, text), text


def test_parsers_reject_trailing_content_with_closing_brackets(spark):
    suffixes = list(
        enumerate(["", ",null]} junk", ",{}]} junk", ',"end"]}', '],"v":[{}'])
    )
    expected_accepted = [(n, n == 0) for n, _ in suffixes]
    post = json.dumps({"session_id": "a", "user_id": 1, "prefix_track_ids": []})
    posts_df = table(
        spark, "feedback_posts", [(n, at(0), post + suffix) for n, suffix in suffixes]
    )
    assert_rows(
        normalize_posts(posts_df).select("arrival_seq", "accepted"), expected_accepted
    )
    lines_df = create_small_table(
        spark,
        [(n, "user\t1\t1\t{}" + suffix) for n, suffix in suffixes],
        "n int, line string",
    )
    assert_rows(parse_lines(lines_df).select("n", "accepted"), expected_accepted)
    sessions_df = table(
        spark,
        "raw_sessions",
        [(n, n, json.dumps(RELATIONS) + suffix) for n, suffix in suffixes],
    )
    assert_rows(
        parse_sessions(sessions_df).selectExpr("ts", "reject_reason is null"),
        expected_accepted,
    )
    files = [
        (f"datasets/{n}/item2idx.json", at(0), f'{{"7": 1}}{suffix}'.encode())
        for n, suffix in suffixes
    ]
    assert_rows(
        read_vocabulary_objects(table(spark, "bucket_objects", files)),
        [("0", "item", 7, 1)],
    )


@pytest.mark.parametrize(
    ("text", "readable"),
    [
        (json.dumps(RELATIONS), True),
        (repr(RELATIONS), True),
        (repr(RELATIONS).replace("None", "null"), False),
        (json.dumps(RELATIONS).replace("null", "None"), False),
        (json.dumps(RELATIONS).replace("null", r'"\q"'), False),
    ],
    ids=[
        "JSON",
        "Python",
        "Python with null",
        "JSON with None",
        "JSON with a bad escape",
    ],
)
def test_relations_must_be_valid_json_or_python_literal(spark, text, readable):
    (session,) = collect_dicts(
        parse_sessions(table(spark, "raw_sessions", [(1, 1, text)]))
    )
    assert session["reject_reason"] == (None if readable else "unreadable relations")
    assert (
        explode_playlist_tracks(
            table(spark, "playlists", [(1, 0, "", "2", text)])
        ).count()
        == 2 * readable
    )
