"""A small ratings dataset covering edge cases. All data, including the corrupt text, is synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone

from tests.support import SCALE

HIT_MOVIE, BULK_USER = 1, 7
LARGEST_ID = 2**63 - 1
SECONDS_PER_YEAR = 365 * 86_400
START_TIMESTAMP = 1_230_768_000
INVALID_RATINGS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0, 3.7, 5.5, 0.25]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    9_999_999_999,
    START_TIMESTAMP - 1,
    START_TIMESTAMP,
    START_TIMESTAMP + 7 * 86_400 - 1,
    START_TIMESTAMP + 7 * 86_400,
]
EDGE_CASE_TITLES = [
    None,
    "",
    "abc",
    "1999)",
    "199)",
    "Quay (1995) ",
    "Quay (199d)",
    "Quay (+199)",
    "Quay (２００１)",
    "Quay (2015-)",
    "Quay [1987]",
    "Quay (1990)\n",
    "Quay 2003😀",
    "Weir (2001)",
    "Weir (2001)",
    "Weir 2 (1999)",
    "Weir II: Again: And Again (2005)",
    "Weir 2 3 (2007)",
    "Weir 1 (2008)",
    "weir IV (2009)",
    "Weir:No Space (2010)",
    ": Nameless (1980)",
    " (1981)",
    '"Kiln", The (1964)',
]
EDGE_CASE_GENRES = [
    None,
    "",
    "Farce|",
    "Farce|Farce",
    "farce",
    " Farce",
    "Quest|Farce",
    "|",
    "Séance|😀",
    "Ｚ",
]
TYPICAL_GENRES = ["Farce", "Quest", "Farce|Quest", "Heist|Quest|Satire", "Fable"]
CORRUPT_RATING_LINES = [
    "",
    "  \r",
    "user::movie::rating::time",
    "1::2::3",
    "1::2::3::4::",
    "1,2,3,4",
    "1:::2::3::4",
    "-1::2::3::4",
    "1234567890123456789::2::3::4",
    "1::２::3::4",
    "1::\t2::3::4",
    "1::2::NA::4",
    "1::2::3,5::4",
    "1::2::4d::4",
    "1::2::4.::4",
    "1::2::.5::4",
    "1::2::5.5::4",
    "1::2::0::4",
    "1::2::10::4",
    "1::2::4.00000000000000000001::4",
    "1::2::3::",
    "1::2::3::1500000000000",
    "1::2::3::4 ",
    "1::2::3::4" * 500,
]
NON_CANONICAL_RATING_LINES = [
    " 8 :: 2 :: 4.00 :: 1300000000 \r",
    "008::02::00.50::0",
    "999999999999999999::2::5::9999999999",
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "id::title::genres",
    "m3::Lost (1990)::Farce",
    "4",
    "5::Only a Title (1991)",
    "6::Split:: Title (1992)::Quest",
    '7::"Unclosed (1993)::Fable\r',
    " 008 :: Padded (1994) :: Farce ",
    "9:::Colon (1995)::",
    "2::Corrected (1996)::Heist",
    "900::Brand New (2020)::Quest",
]
EDGE_CASE_PROPS = [
    None,
    "",
    "{}",
    '{"k": null}',
    '{"k": "5"}',
    '{"k": 5.0}',
    '{"k": true}',
    '{"k": 5',
    '{"k": 5} tail',
    '{"k": 5},{"k": 6}',
    "{'k': 5}",
    '[{"k": 5}]',
    '{"K": 5}',
    '{"inner": {"k": 5}}',
    '{"k": -9223372036854775808}',
    '{"k": 9223372036854775808}',
    ' {"other": [1], "k": 2} ',
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(4)
    titles = [
        f"Ferry of Reel {index} ({1960 + 3 * index})" for index in range(16)
    ] + EDGE_CASE_TITLES
    genres = EDGE_CASE_GENRES + [rng.choice(TYPICAL_GENRES) for _ in titles]
    movies = [
        (movie_id, title, genres[movie_id * 7 % len(titles)])
        for movie_id, title in enumerate(titles, start=1)
    ]
    movies += [
        (70, "Never Rated (2000)", "Quest|Unheard"),
        (-3, "Below Zero (1970)", "Fable"),
    ]
    ratings = _ratings(rng, 2_400, users=150)
    rating_lines = [
        f"{user_id}::{movie_id}::{rating:g}::{rated_at}"
        for user_id, movie_id, rating, rated_at in _ratings(rng, 1_500, users=400)
        if 0 <= user_id < LARGEST_ID and rating in SCALE and rated_at is not None
    ]
    movie_lines = [
        f"{movie_id}::{title}::{movie_genres}"
        for movie_id, title, movie_genres in movies[:35]
        if "\n" not in str(title)
    ]
    return {
        "ratings": ratings,
        "probe_ratings": _ratings(rng, 400, users=170)
        + [(1, 70, 3.0, START_TIMESTAMP), (999, 70, 2.0, 4 * START_TIMESTAMP)],
        "quiz_ratings": _ratings(rng, 400, users=170)
        + [(1, 2, 3.0, 4 * START_TIMESTAMP), (1, 71, 1.0, None)],
        "movies": movies,
        "rating_lines": _add_line_numbers(
            rng, rating_lines + CORRUPT_RATING_LINES + NON_CANONICAL_RATING_LINES
        ),
        "movie_lines": _add_line_numbers(rng, movie_lines + EDGE_CASE_MOVIE_LINES),
        "rating_feed": _generate_feed(
            rng,
            _ratings(rng, 300, users=200)
            + ratings[:40]
            + [(998, 72, 2.0, START_TIMESTAMP)],
        ),
        "events": _generate_events(rng),
    }


def _ratings(rng: random.Random, count: int, users: int) -> list[tuple]:
    """Generate skewed ratings: about a third for one movie, a quarter from one user, and one heavily duplicated row."""
    rows = []
    for _ in range(count):
        user_id = BULK_USER if rng.random() < 0.25 else int(users * rng.random() ** 2)
        movie_id = HIT_MOVIE if rng.random() < 0.33 else rng.randint(2, 45)
        half_stars = round(4 + movie_id % 4 + user_id % 3 + rng.gauss(0, 1.6))
        rows.append(
            (
                user_id,
                movie_id,
                min(max(half_stars, 1), 10) / 2,
                START_TIMESTAMP + rng.randrange(11 * SECONDS_PER_YEAR),
            )
        )
    rows += [
        (500 + index, 2 + index, rating, START_TIMESTAMP)
        for index, rating in enumerate(INVALID_RATINGS)
    ] * 2
    rows += [
        (3, 5, rng.choice(SCALE), rated_at) for rated_at in EDGE_CASE_TIMESTAMPS
    ] * 2
    rows += [
        (LARGEST_ID, LARGEST_ID, 2.0, START_TIMESTAMP),
        (-9, -3, 4.5, START_TIMESTAMP),
        (4, 6, 1.0, START_TIMESTAMP),
        (4, 6, 5.0, START_TIMESTAMP),
    ]
    rows += [(5, 3, 4.0, START_TIMESTAMP + SECONDS_PER_YEAR)] * (count // 8)
    rng.shuffle(rows)
    return rows


def _add_line_numbers(rng: random.Random, lines: list[str]) -> list[tuple]:
    rows = [(3 * index + 1, line) for index, line in enumerate(lines)]
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    delays = [-500, 2, 3_600, 3_600.001, 50 * 86_400]
    events = []
    for index, row in enumerate(ratings):
        received_at = min(row[3] or START_TIMESTAMP, 2 * START_TIMESTAMP) + rng.choice(
            delays
        )
        events.append(
            (5_000_000_000 + index, *row, epoch + timedelta(seconds=received_at))
        )
    events += events[:30] + events[:1] * 100
    rng.shuffle(events)
    return events


def _generate_events(rng: random.Random) -> list[tuple]:
    props = EDGE_CASE_PROPS + [f'{{"k": {item}}}' for item in range(8)] * 3
    values = [None, math.nan, math.inf, -math.inf] + [
        round(rng.uniform(-20, 300), 2) for _ in range(60)
    ]
    timestamps = [None] + [datetime(2024, 1, 5, hour, 59) for hour in range(24)]
    event_types = [None, "", "view", "View", "click"]
    user_ids = [None, *range(12)]
    return [
        (
            index // 2,
            *map(rng.choice, (timestamps, user_ids, event_types, values, props)),
        )
        for index in range(600)
    ]
