"""Generate a small input dataset with a high density of edge cases.

All data is synthetic, including the accounts and malformed responses. Values are drawn from small
ranges to force key collisions and timestamp ties. The dates fall around two DST transitions.
"""

import json
import random
from datetime import datetime, timedelta

from moodmix import rules
from moodmix.sources import inputs

DAYS = [datetime(2024, *day) for day in [(3, 10), (10, 27), (10, 28), (10, 30)]]
CODES = [0, 0, 1, 3, 45, 52, 61, 82, 71, 86, 95, -1, None]
TEMPERATURES = [-7.25, -0.4, -0.04, 0.05, 2.5, 3.5, 4.9, 5.0, 12.35, 21.0, 30.5, None]
WINDS = [0.0, 7.25, 8.0, 12.0, 19.95, 20.0, 20.1, 21.9, 33.333, 140.0, None]
MARKETS = ["AT", "AT", "AT", "DE", "LI", "ZZ", "at", "AT ", "", "ALL", None]
GENRES = [
    "pop",
    "pop",
    "chill",
    "ambient",
    "indie",
    "jazz",
    "blues",
    "soul",
    "POP",
    "pop ",
    None,
]
TEXTS = [
    "Plain",
    "a|b",
    'say "hi"',
    "Ünïcode 音楽 🎵",
    " padded ",
    "two\nlines",
    "",
    None,
]
TILES = ["A|B|small", "A|B|", "||", "A|B|C|small", "a|b", "音楽|two\nlines|x", "", None]
URIS = [f"music:{number}" for number in range(150)] + [
    "music:é",
    "music:🎵",
    "music:ｚ",
    "MUSIC:1",
]
NON_OBJECT_BODIES = [None, "", " ", "null", "[]", '"ok"', "<html>down</html>"]
INVALID_BODIES = [*NON_OBJECT_BODIES, '{"a":', "{} x", "{'a':1}"]
EVENT_TYPES = [
    "create_ok",
    "create_failed",
    "reset",
    "open_preview",
    "connect",
    "RESET",
    None,
]


class _DataGenerator(random.Random):
    def moment(self) -> datetime:
        """Return a timestamp near midnight, a daypart boundary, or the hour of a DST transition."""
        return self.choice(DAYS) + timedelta(
            hours=self.choice([0, 1, 2, 3, 4, 5, 12, 17, 18, 19, 23]),
            minutes=self.choice([0, 0, 0, 9, 30, 59]),
            microseconds=self.choice([0, 0, 0, 1, 59_999_999]),
        )

    def some(self, values: list, max_size: int) -> list | None:
        return (
            None
            if self.random() < 0.06
            else self.choices(values, k=self.randint(0, max_size))
        )

    def uri(self) -> str | None:
        return self.choice([None, "", "music:unknown"] + URIS[:8] * 6 + URIS)

    def user(self) -> int | None:
        return self.choice([1, 1, 1, 1, None, -5, *range(2, 20)])

    def fields(self, **values) -> dict:
        """Build a JSON object with fields randomly omitted or set to null."""
        present = {
            name: value for name, value in values.items() if self.random() > 0.05
        }
        return {
            name: value if self.random() > 0.05 else None
            for name, value in present.items()
        }

    def series(self, values: list, length: int) -> list:
        return self.choices(
            values, k=self.choice([length] * 4 + [length // 2, length + 2])
        )

    def response(self, payload: dict, fetched_ts: datetime | None = None) -> dict:
        body = json.dumps(
            payload, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        return {
            "fetched_ts": fetched_ts or self.moment(),
            "http_status": self.choice([200] * 12 + [399, 400, 503, None]),
            "body": self.choice([body] * 40 + [f"\n {body} ", "{}", *INVALID_BODIES]),
        }

    def log(self, table: inputs.Input, rows: list[dict]) -> list[dict]:
        """Assign row IDs, add duplicates (including one heavily repeated row), and shuffle."""
        rows = [
            {table.id_column: row_id, **row}
            for row_id, row in enumerate(rows, start=-3)
        ]
        rows += self.choices(rows, k=len(rows) // 5) + [self.choice(rows)] * (
            len(rows) // 3
        )
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int = 7) -> dict[inputs.Input, list[dict]]:
    """Generate rows for all ten input tables."""
    gen = _DataGenerator(seed)
    requests = gen.log(inputs.REQUESTS, [_make_request(gen) for _ in range(400)])
    log_rows_by_table = {
        inputs.READINGS: [_make_reading(gen) for _ in range(900)],
        inputs.SAVED_PLAYLISTS: [_make_playlist(gen) for _ in range(120)],
        inputs.SESSION_EVENTS: [_make_event(gen) for _ in range(500)],
        inputs.WEATHER_PAYLOADS: [
            _make_forecast_response(gen, gen.choice(requests[:60])) for _ in range(300)
        ],
        inputs.SEARCH_PAYLOADS: [
            _make_search_response(gen, gen.choice(requests[:60])) for _ in range(150)
        ],
        inputs.TRACK_PAYLOADS: [_make_track_response(gen) for _ in range(50)],
        inputs.USER_PAYLOADS: [_make_sign_in_response(gen) for _ in range(70)],
    }
    return {
        inputs.LOCATIONS: _make_locations(),
        inputs.TRACKS: _make_tracks(gen),
        inputs.REQUESTS: requests,
        **{table: gen.log(table, rows) for table, rows in log_rows_by_table.items()},
    }


def _make_locations() -> list[dict]:
    locations = {
        1: ("AT", "Europe/Berlin"),
        2: ("US", "America/New_York"),
        3: (None, "Asia/Kolkata"),
        4: ("ALL", "+01:00"),
        5: ("unknown", "europe/berlin"),
        9: ("AT", None),
    }
    return [
        dict(
            location_id=location_id,
            country=country,
            latitude=0.0,
            longitude=0.0,
            time_zone=time_zone,
        )
        for location_id, (country, time_zone) in locations.items()
    ]


def _make_tracks(gen: _DataGenerator) -> list[dict]:
    tracks = [
        {
            "track_id": track_id,
            "uri": gen.uri(),
            "title": gen.choice(TEXTS),
            "artists": gen.some(TEXTS + [f"Artist {n}" for n in range(200)], 3),
            "image_urls": gen.some(["large", "small", "", None], 3),
            "genres": gen.some(GENRES, 4),
            "markets": gen.some(["AT"] * 12 + ["DE"] * 6 + ["LI", "at", None], 4),
            "search_rank": gen.choice([1, 2, 3, 50, None]),
            "valence": gen.choice([0.2, 0.4, 0.6, 0.8, 0.8, 0.8, None]),
            "energy": gen.choice([0.3, 0.5, 0.9]),
            "tempo": gen.choice([0.0, 100.0, 120.0, 120.0, 121.5, 180.0]),
            "acousticness": gen.choice([0.2, 0.7]),
        }
        for track_id in range(-5, 400)
    ]
    for link in range(6):
        tracks += [
            {
                "track_id": 1000 - link,
                "artists": [f"Chain {link}", f"Chain {link + 1}"],
            },
            {
                "track_id": 2000 + link,
                "uri": f"music:rare-{link}",
                "artists": ["Chain 0"],
                "genres": [f"wave-{link}" if link else "sleep", f"wave-{link + 1}"],
                "markets": ["LI"],
            },
        ]
    return tracks


def _make_reading(gen: _DataGenerator) -> dict:
    local_ts = gen.moment()
    return {
        "location_id": gen.choice([1, 1, 1, 2, 3, 4, 5, 6]),
        "local_ts": local_ts,
        "fetched_ts": local_ts
        + timedelta(minutes=gen.choice([-200, -30, 0, 0, 15, 3000])),
        "temperature": gen.choice(TEMPERATURES),
        "wind_speed": gen.choice(WINDS),
        "weather_code": gen.choice(CODES),
        "rain": gen.choice([0.0, 1.5, None]),
        "visibility": gen.choice([800.0, 30000.0]),
    }


def _make_request(gen: _DataGenerator) -> dict:
    burst_ts = DAYS[2] + timedelta(seconds=gen.randrange(-120, 120, 2))
    requested_ts = gen.choice([gen.moment(), burst_ts])
    return {
        "user_id": gen.choice([1, gen.user()]),
        "location_id": gen.choice([1, 1, 1, 2, 3, 6, 9, None]),
        "requested_ts": requested_ts,
        "local_ts": gen.choice([requested_ts] * 8 + [gen.moment(), None]),
        "market": gen.choice(MARKETS),
        "asked_mood": gen.choice(
            [*rules.NAMED_MOODS, "calm", "Calm ", "Rain Night", "", None]
        ),
    }


def _make_playlist(gen: _DataGenerator) -> dict:
    mood = gen.choice(list(rules.WEATHER_MOODS)[::3])
    suffixes = [f" | Mood: {mood}"] * 8 + [
        f" | Mood: {mood}\n",
        f"| Mood: {mood}",
        " | Mood: Calm",
    ]
    uris = [gen.uri() for _ in range(gen.choice([0, 1, 4, 5, 6, 6, 12, 20, 21, 90]))]
    return {
        "user_id": gen.user() or 0,
        "market": gen.choice(MARKETS),
        "created_ts": gen.moment(),
        "playlist_name": gen.choice(TEXTS),
        "description": gen.choice(
            [f"Weather:\nany{gen.choice(suffixes)}"] * 9 + [None]
        ),
        "is_public": gen.choice([True, False, None]),
        "uris": gen.choice([uris] * 15 + [None]),
    }


def _make_event(gen: _DataGenerator) -> dict:
    return {
        "user_id": gen.user(),
        "event_ts": gen.moment(),
        "event_type": gen.choice(EVENT_TYPES),
        "weather": gen.choice(TEXTS),
        "summary": gen.choice(TEXTS),
        "preview": gen.some(TILES, 3),
    }


def _make_forecast_response(gen: _DataGenerator, request: dict) -> dict:
    kind = gen.choice(["current", "current", "hourly", "daily", "other"])
    local_ts = gen.moment()
    codes = CODES + [61.0]
    if kind == "daily":
        dates = [
            f"{local_ts + timedelta(days=day_offset):%Y-%m-%d}"
            for day_offset in range(6)
        ]
        dates[2] = gen.choice(
            [dates[2], dates[0], "2024-02-30", "2024-1-5", "soon", "", None]
        )
        payload = gen.fields(
            daily=gen.fields(
                time=dates,
                temperature_2m_max=gen.series([2.5, 2.5, 2.5, -0.4, None], 6),
                temperature_2m_min=gen.series([-3.5], 6),
                weathercode=gen.series([61, 61.0, 61, 0, None], 6),
            )
        )
    else:
        times = [f"{local_ts:%Y-%m-%d}T{hour:02}:00" for hour in range(24)]
        malformed_times = [
            f"{times[3]}:00",
            times[3].replace("T", " "),
            times[3].replace("03:", "24:"),
        ]
        times[3] = gen.choice(
            [times[3], times[2], times[3][:-2] + "30", *malformed_times, "", None]
        )
        payload = gen.fields(
            hourly=gen.fields(
                time=times,
                temperature_2m=gen.series(TEMPERATURES + [7], 24),
                wind_speed_10m=gen.series(WINDS + [21], 24),
                weather_code=gen.choice([gen.series(codes, 24)] * 3 + [None]),
                weathercode=gen.series(codes, 24),
            )
        )
    delay = timedelta(seconds=gen.choice([-1, 0, 5, 5, 60, 60.000001]))
    return {
        "kind": kind,
        "location_id": gen.choice([1, 1, 2]),
        "request_id": gen.choice([request["request_id"]] * 4 + [None]),
        "local_ts": local_ts,
        **gen.response(payload, request["requested_ts"] + delay),
    }


def _make_search_response(gen: _DataGenerator, request: dict) -> dict:
    genres = ["pop", "jazz", 'pop" OR genre:"jazz', "", "a or b"]
    queries = [f'genre:"{genre}"' for genre in genres]
    n_items = gen.randrange(25)
    items = [
        gen.choice([gen.fields(uri=gen.uri())] * 9 + [None]) for _ in range(n_items)
    ]
    return {
        "request_id": gen.choice([request["request_id"]] * 9 + [9999]),
        "call_no": gen.randint(1, 3),
        "search_text": gen.choice(queries),
        "market": gen.choice(["AT", "DE", ""]),
        **gen.response(gen.fields(tracks=gen.fields(items=items))),
    }


def _make_track_response(gen: _DataGenerator) -> dict:
    def make_track() -> dict:
        return gen.fields(
            uri=gen.uri(),
            name=gen.choice(TEXTS),
            artists=gen.some([None, {}, *({"name": text} for text in TEXTS)], 3),
            album=gen.fields(
                images=gen.some([{"url": "large"}, {"url": "small"}, None], 2)
            ),
        )

    tracks = [gen.choice([make_track()] * 7 + [None]) for _ in range(4)]
    return gen.response(gen.fields(tracks=tracks))


def _make_sign_in_response(gen: _DataGenerator) -> dict:
    account_id = gen.choice(["account-a", "account-b", ""])
    profile = gen.fields(id=account_id, more={"display_name": "x"})
    name_field = gen.choice([{}, {"display_name": gen.choice(TEXTS)}])
    return {"user_id": gen.user() or 0, **gen.response(profile | name_field)}
