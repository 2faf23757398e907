"""A small synthetic corpus covering every kind of edge case that the input tables may contain."""

from __future__ import annotations

import json
import math
import random
from decimal import Decimal

from tests.support import START_TIME, WORD_LISTS, timestamp_at, make_post

HOUR = 3600
DAY = 24 * HOUR
BEFORE_1970 = -START_TIME.timestamp() - 25

_TEXT_FRAGMENTS = [
    *"glad GLAD grim ref ref ref calm keeper cheer shock b1g the so is day tenth fifth minus tiny huge".split(),
    *"not no never isn't crystal palace Palace! #Palace rovers élan ÉLAN crystal_palace slang мяч ⚽ 😀😀".split(),
    *"#gutted #GUTTED #joy #joy #anger #up#we (#up) @fan @Fan: http://x t.co/y (httpd) glad! ...grim... #".split(),
    *[
        "grim day",
        "not so glad",
        "crystal palace",
        "crystal palace",
        "",
        " ",
        "glad\nglad",
        "grim\tref",
        "a\xa0glad",
    ],
    *['"quoted\\"', "\x01", "overweight"],
]
_THEME_WORDS = "pie chips gravy tea burger onions sauce kiosk".split()
_COORDINATES = [(None, None)] * 6 + [
    (51.5, -0.25),
    (0.0, 0.0),
    (-0.0005, 1e7),
    (90.0, -180.0),
    (91.0, 0.5),
    (None, 3.0),
    (math.nan, 1.0),
    (-math.inf, 2.0),
]


def _make_word_lists() -> dict[str, list[str]]:
    extra_lines = {
        "emotion_lines": [
            "glad\tjoy\t1",
            "hangry\tanger\t1",
            "ANGRY\tanger\t1",
            "\tjoy\t1",
            "x\t1",
            "",
            "x\ty\t1\tz",
        ],
        "hashtag_lines": [
            "joy\ttenth\t0.1",
            "joy\tfifth\t.2",
            "anger\tminus\t+0.3",
            "anger\ttiny\t1e-18",
            "joy\thuge\t999999.999999999999999999",
            "joy\t#joy\t 2.5E-1 ",
            "joy\t#up\t0",
            "joy\tbad\tNaN",
            "joy\tbad\t0,5",
            "joy\tbad\t1000000",
            "Anger\tslang\t5.",
            "joy\thttpd\t1",
        ],
        "phrase_lines": [
            "not so glad\t-0.5",
            "so glad\t1",
            "day grim\t0",
            "glad  glad\t-1",
            "a b c glad\t-1",
            "#\t1",
        ],
        "affect_lines": [
            "tenth,,,-0.1",
            "Glad,0,0,1",
            " glad,0,0,1",
            "ref,0,0,n/a",
            "ref,0,0",
            "is,0,0,1",
        ],
        "stopword_lines": ["not,,The, calm,the", ""],
    }
    return {name: lines + extra_lines[name] for name, lines in WORD_LISTS.items()}


def _make_text(rng: random.Random) -> str | None:
    fixed_texts = [
        None,
        "",
        "RT @fan: glad crystal palace",
        "RTE glad",
        "rt glad",
        *["ref ref crystal palace"] * 5,
    ]
    return (
        rng.choice(fixed_texts)
        if rng.random() < 0.25
        else " ".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randint(1, 16)))
    )


def _posts(rng: random.Random) -> list[dict]:
    post_ids = [-(2**63), -7, 0, *range(1, 420), 2**63 - 1]
    rows = []
    for post_id in post_ids:
        lat, lon = rng.choice(_COORDINATES)
        event_time = rng.choice(
            [-HOUR, -HOUR, DAY - HOUR, 3 * DAY, BEFORE_1970]
        ) + rng.randrange(0, 2 * HOUR, 30)
        arrival_time = event_time + rng.choice(
            [0, 0.001, 1, 2.5, 9.999999, -0.0005, 600, 600.000001, HOUR, 2 * DAY]
        )
        row = make_post(
            post_id,
            _make_text(rng),
            event_time,
            arrival_time,
            user_id=rng.choice([1, rng.randint(-2, 30)]),
            lang=rng.choice(["en"] * 20 + ["EN", "fr", "", None]),
            lat=lat,
            lon=lon,
            reply_to_id=rng.choice(
                [
                    None,
                    None,
                    3,
                    post_id,
                    max(post_id - 1, 0),
                    rng.choice(post_ids),
                    9999,
                ]
            ),
            retweet_of_id=rng.choice(
                [None, None, None, 5, post_id, rng.choice(post_ids), 9999]
            ),
        )
        redelivered_row = row | {
            "received_at": timestamp_at(arrival_time + rng.choice([0.5, 20, DAY]))
        }
        conflicting_row = redelivered_row | {
            "text": _make_text(rng),
            "lang": "en",
            "ts": timestamp_at(event_time + 1),
            "user_id": 31,
        }
        rows += rng.choice(
            [[row]] * 7
            + [
                [row, row],
                [row, redelivered_row, redelivered_row],
                [row, conflicting_row],
            ]
        )
    rows.append(
        make_post(
            500,
            "crystal palace "
            + " ".join(rng.choices(_TEXT_FRAGMENTS, k=3000))
            + " keeper",
        )
    )
    rows.append(make_post(501, "tenth fifth minus"))
    rows.append(make_post(502, "tenth fifth minus tiny"))
    # The other texts are random, so these are the only ones with a theme.
    rows += [
        make_post(600 + n, " ".join(rng.sample(_THEME_WORDS, 4)), 60 * n)
        for n in range(30)
    ]
    rng.shuffle(rows)
    return rows


def _make_feed_lines(rng: random.Random) -> list[dict]:
    def make_raw_line() -> str:
        post_id = rng.randrange(380, 460)
        fields = {
            "id": post_id,
            "created_at": f"{timestamp_at(rng.randrange(2 * DAY)):%Y-%m-%dT%H:%M:%SZ}",
            "user": {"id": rng.randrange(30), "handle": "fan"},
            "lang": "en",
            "text": _make_text(rng),
        }
        edge_case_fields = [
            {"lang": 7},
            {"id": "12"},
            {"geo": {"lat": 51, "lon": -0.25}},
            {"geo": []},
            {"reply_to_id": 1.5},
        ]
        line = json.dumps(fields | rng.choice([{}] * 6 + edge_case_fields))
        non_post_lines = [
            line[:-1],
            " ",
            "oops",
            '{"limit":{"missed":3}}',
            json.dumps({"delete": {"id": post_id}}),
        ]
        return rng.choice([line] * 12 + non_post_lines)

    return [
        {
            "line_id": n,
            "received_at": timestamp_at(rng.randrange(0, 60, 3)),
            "raw_line": make_raw_line(),
        }
        for n in range(200)
    ]


def _make_edits(rng: random.Random) -> list[dict]:
    rows = [
        {
            "edit_id": edit_id,
            "edited_at": timestamp_at(
                rng.choice([-HOUR, 0, 0, 1800, DAY, 2 * DAY, 9 * DAY])
            ),
            "lexicon": rng.choice(
                ["emotion", "hashtag", "hashtag", "phrase", "affect", "Affect"]
            ),
            "term": rng.choice(
                ["glad", "ref", "calm", "day", "the", "Glad", "#joy", "grim day", ""]
            ),
            "score": rng.choice(
                [None, Decimal(0), Decimal("0.5"), Decimal("-2.000001")]
            ),
        }
        for edit_id in rng.sample(range(100), 60)
    ]
    return rows + rows[:10]


def _make_phases() -> list[dict]:
    phases = [
        (1, "palace", 1, "build-up", -HOUR, -1800),
        (1, "palace", 2, "start", -1800, 600),
        (1, "palace", 2, "goal scored", 0, 900),
        (1, "palace", 3, "video review", 900, 900),
        (1, "palace", 4, "goal scored", 900, 1800),
        (1, "palace", 5, "end", 1800, HOUR),
        (1, "rovers", 1, "start", -1800, 600),
        (1, "rovers", 2, "goal conceded", 0, HOUR),
        (2, "rovers", 1, "goal conceded", DAY, DAY - 60),
        (2, "palace", 1, "start", BEFORE_1970, 400 * DAY),
        (3, "nobody", 1, "start", 0, HOUR),
    ]
    columns = (
        "phase_id",
        "match_id",
        "topic",
        "phase_order",
        "phase",
        "start_ts",
        "end_ts",
    )
    return [
        dict(zip(columns, (n, *fields, timestamp_at(start), timestamp_at(end))))
        for n, (*fields, start, end) in enumerate(phases)
    ]


def _make_topics() -> list[dict]:
    phrases = [
        ("palace", "crystal palace"),
        ("palace", " Palace, CRYSTAL "),
        ("palace", "#up we"),
        ("Palace", "palace"),
        ("rovers", "rovers"),
        ("rovers", "rovers"),
        ("rovers", "Élan"),
        ("officials", "ref ref"),
        ("wordless", " - "),
        ("unused", "winter cup"),
    ]
    return [
        {"phrase_id": n, "topic": topic, "phrase": phrase}
        for n, (topic, phrase) in enumerate(phrases)
    ]


def _make_labels(rng: random.Random) -> list[dict]:
    sentiments = [
        "positive",
        "positive",
        "negative",
        "negative",
        "neutral",
        "unsure",
        "Positive",
        None,
    ]
    return [
        {
            "label_id": label_id,
            "post_id": rng.randrange(250, 440),
            "annotator_id": rng.randrange(3),
            "sentiment": rng.choice(sentiments),
        }
        for label_id in rng.sample(range(1000), 500)
    ]


TABLES = {
    **_make_word_lists(),
    "posts": _posts(random.Random(1)),
    "feed_lines": _make_feed_lines(random.Random(2)),
    "lexicon_edits": _make_edits(random.Random(3)),
    "post_labels": _make_labels(random.Random(4)),
    "phases": _make_phases(),
    "topics": _make_topics(),
}
