"""Small input tables of schema-valid edge cases: duplicates, ties, shared sessions, nulls, NaN and 64-bit ids.

All data is synthetic, including the malformed strings.
"""

import json
import random

from tests.helpers import at

NAN = float("nan")

_TRACKS = [*range(1, 45), -5, 2**62]
_USERS = [*range(24), -3, 2**61]
_RATIOS = [None, NAN, -1.0, 0.25, 0.26, 0.5, 0.75, 1.0, 1.0, 1.0, 1.0, 1.4]
_NUMBER_TEXTS = [
    None,
    "",
    "n/a",
    "nan",
    "inf",
    "1,204",
    "1d",
    "1e999",
    " 7 ",
    "-1",
    "0",
    "+.5",
    "2.",
    "1E-2",
]
_LIST_LENGTHS = [None, -1, 0, 3, 2**31 - 1]
_LIVE_SESSIONS = [
    "kiosk",
    "kiosk",
    "kiosk",
    "Kiosk",
    "kiosk ",
    "caf\u00e9",
    "cafe\u0301",
    "",
    "3",
    "17",
    *"abcdefghij",
]


def _random_track(rng):
    return (
        _TRACKS[0]
        if rng.random() < 0.3
        else _TRACKS[int(len(_TRACKS) * rng.random() ** 2)]
    )


def _random_plays(rng):
    rows = []
    for index in range(170):
        user, ts = 0 if rng.random() < 0.3 else rng.choice(_USERS), rng.randrange(
            30
        ) * 43_200
        length = 260 if index == 5 else rng.randrange(1, 9)
        rows += [
            (
                str(index % 150),
                user,
                ts,
                pos,
                _random_track(rng),
                rng.choice([None, NAN, 9.0]),
                rng.choice(_RATIOS),
            )
            for pos in range(length)
        ]
    return rows + rng.sample(rows, 60)


def _random_relations(rng):
    def random_entry():
        fields = {
            "type": rng.choice(["track"] * 15 + ["album", "Track"]),
            "id": _random_track(rng),
        }
        fields["playratio"] = rng.choice([None, "x", "0.9", 0.1, 0.6, 1, 1.0, 1.2])
        fields["playtime"] = rng.choice([None, "", "12", 30, 1.5])
        if rng.random() < 0.08:
            fields[rng.choice(list(fields))] = rng.choice(
                [None, "", 0, "0", "7", "junk", True]
            )
        if rng.random() < 0.1:
            del fields[rng.choice(list(fields))]
        return fields

    owner = {"type": "user", "id": rng.choice([*_USERS[:12], "4", "guest", None])}
    document = {
        "subjects": [{"type": "device", "id": 1, "label": "Kim's None"}, owner][
            rng.randrange(2) :
        ],
        "objects": [random_entry() for _ in range(rng.randrange(12))],
    }
    text = rng.choice([json.dumps, repr])(document)
    return rng.choice(
        [text] * 25 + [None, "", "nan", text[:-3], f"[{text}]", text + text]
    )


def _random_payload(rng):
    tracks = [_random_track(rng) for _ in range(rng.randrange(4))]
    body = {
        "session_id": rng.choice(_LIVE_SESSIONS),
        "user_id": rng.choice(_USERS),
        "prefix_track_ids": tracks,
        "playratios": [
            rng.choice([0, 0.123456789012345, "0.5", 1.5e-7]) for _ in tracks
        ],
        "timestamp": "2026-03-01T00:00:00Z",
        "source": "import",
    }
    if rng.random() < 0.6:
        body[rng.choice(list(body))] = rng.choice(
            [None, "", "12", 12, 1.5, True, [], [None], ["3"], [1.0], {"a": 1}]
        )
    if rng.random() < 0.2:
        del body[rng.choice(list(body))]
    text = json.dumps(body)
    return rng.choice(
        [text] * 25 + [None, "", text[:-1], f"[{text}]", text + text, repr(body)]
    )


def _log(rng):
    times = [
        "2026-03-01T01:00:00",
        "2026-03-02T23:59:59.999999Z",
        "2026-03-08T02:30:00-03:30",
        "2026-02-30T00:00:00",
    ]
    times += [
        "2026-03-03T00:00:00+23:59",
        "2026-03-01 01:00:00",
        "2026-03-01T24:00:00",
        "just now",
        "",
    ]
    rows = []
    for seq in rng.sample(range(10_000), 150):
        tracks = [
            rng.choice([_random_track(rng)] * 8 + [None, 999])
            for _ in range(rng.randrange(7))
        ]
        ratios = [
            rng.choice(_RATIOS) for _ in range(rng.choice([len(tracks)] * 4 + [0, 8]))
        ]
        session_and_user = rng.choice(_LIVE_SESSIONS), rng.choice(
            [*_USERS, *range(900, 920)]
        )
        source = rng.choice([None, "live", "Live", "unknown", "history"])
        event_metadata = rng.choice(times), source, at(30 * rng.randrange(120))
        rows.append(
            (
                seq,
                f"file-{rng.randrange(13)}",
                *session_and_user,
                tracks,
                ratios,
                *event_metadata,
            )
        )
    return rows + rng.sample(rows, 20) + rows[:1] * 30


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def generate_rows(count, row_factory):
        rows = [row_factory() for _ in range(count)]
        return rows + rows[:3]

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_name():
        return rng.choice([None, "", "nan", "None", 'A "b",\nc', "Åse"])

    def random_song():
        noise_rate = rng.choice([0.05, 0.5])
        cells = [
            (
                rng.choice(_NUMBER_TEXTS)
                if rng.random() < noise_rate
                else str(rng.random())
            )
            for _ in range(32)
        ]
        return (
            maybe_null(_random_track(rng)),
            random_name(),
            random_name(),
            rng.choice(_NUMBER_TEXTS),
            random_name(),
            *cells,
        )

    def random_features():
        values = [
            rng.choice([rng.random()] * 150 + [None, NAN, -0.1, 1.1, 0.0, 1.0])
            for _ in range(8)
        ]
        vectors = [values] * 6 + [[0.5] * 8] * 4 + [[0.0] * 8, [None] * 8, [NAN] * 8]
        return maybe_null(rng.randrange(90)), *rng.choice(vectors)

    artifacts = {
        "pretrain/b/vocab.pkl": 5,
        "pretrain/a/vocab.pkl": 5,
        "Pretrain/c/vocab.pkl": 9,
        "pretrain/d/vocab": 9,
    }
    return {
        "plays": _random_plays(rng),
        "raw_sessions": generate_rows(
            150,
            lambda: (
                rng.randrange(400),
                maybe_null(rng.randrange(-2, 90) * 10**6),
                _random_relations(rng),
            ),
        ),
        "songs": generate_rows(60, random_song),
        "audio_features": generate_rows(140, random_features),
        "catalog_tracks": generate_rows(
            40,
            lambda: (
                maybe_null(_random_track(rng)),
                None,
                random_name(),
                rng.choice(_NUMBER_TEXTS),
                1,
            ),
        ),
        "listeners": generate_rows(
            29,
            lambda: (
                maybe_null(rng.choice(_USERS)),
                1,
                random_name(),
                random_name(),
                1,
                rng.choice(_NUMBER_TEXTS),
            ),
        ),
        "playlists": generate_rows(
            40,
            lambda: (
                maybe_null(rng.randrange(30)),
                1,
                random_name(),
                rng.choice(_NUMBER_TEXTS),
                _random_relations(rng),
            ),
        ),
        "feedback_posts": [
            (seq, at(seq * 47.0001), _random_payload(rng)) for seq in range(300)
        ],
        "feedback_log": _log(rng),
        "rec_requests": [
            (
                n,
                rng.choice([*_LIVE_SESSIONS, "nobody"]),
                rng.choice(_LIST_LENGTHS),
                at(30 * rng.randrange(120)),
            )
            for n in range(60)
        ],
        "model_vocabs": [
            (key, at(minute if idx == 1 else 0), track, idx)
            for key, minute in artifacts.items()
            for idx, track in enumerate(rng.sample(_TRACKS, 35), start=1)
        ],
    }
