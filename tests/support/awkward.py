"""Generate a small edge-case dataset with ties, nulls, duplicates, boundary values and skewed keys.

All posts, profiles and corrupted texts here are synthetic test data.
"""

import json
import random
from datetime import timedelta

from feedmill import schemas
from tests.support.rows import parse_utc, get_hour_partition, wire_time

TIMESTAMPS = [
    parse_utc(text)
    for text in (
        "2023-12-31 18:29:59.999",
        "2023-12-31 18:30",
        "2023-12-31 23:59:59.999",
        "2024-01-01 00:00",
        "2024-01-01 00:30",
        "2024-01-01 01:00:00.001",
        "2024-01-02 00:00",
        "2024-01-02 00:00:00.001",
        "2024-01-04 06:14:59.999",
        "2024-01-04 06:15",
        "2024-01-05 06:15",
        "2024-01-08 00:00",
    )
]
# The last two values in USERS and HASHTAGS sort differently by code point than by UTF-16 code unit.
USERS = ["busy"] * 6 + ["10", "9", "a", "A", "NaN", "", None, None, "～", "😀"]
HASHTAGS = ["#a"] * 4 + [
    "#A",
    "#a ",
    "#b",
    "#é",
    "#é",
    None,
    *(f"#t{n}" for n in range(8)),
    "#～",
    "#😀",
]
COUNTS = [None, 0, 0, 1, 1, 7, -3, 999, 1000, 5000, 5001, 2**31, -(2**31) - 1]
MEDIA_KEYS = ["m1", "m1", "m2", "m3", "m4", "NaN", None]
MEDIA_TYPES = ["photo", "photo", "Photo", "video", "animated_gif", "NaN", None]
PLACES = ["g1", "g1", "g2", "g3", "all", "NaN", None, None]
COUNTRIES = ["AA", "AA", "aa", "BB", "unknown", "NaN", None]
REPLY_SETTINGS = ["everyone", "everyone", "Everyone", "following", None]
SENTIMENT_LABELS = ["positive", "negative", "unsure", None]
BOUNDING_BOXES = [
    "[1.5,2.5,2.5,3.5]",
    " [ -0.5, -0.5, -0.25, 1e-1 ] ",
    "[179.25,-17.5,-178.75,-16.25]",
    "[170,0,-179,0]",
    "[180,90,180,90]",
    "[0,5,1,4]",
    "[0,0,181,1]",
    "[0,0,1]",
    "[0,0,1,1,1]",
    '["0",0,1,1]',
    "[0,0,1,null]",
    "[0,0,1,1] x",
    "NaN",
    None,
]
TEXTS = [
    "Fun-day #a #a\n#B",
    "#fun and SPORT, sport",
    "funs éfun fun_ learn2 #2024",
    "𝐀learn 😀education 𝐀#no 😀#yes",
    "a#b #a#b ##c technology\r\n",
    "ſport #日本 #日本go Learn",
    "",
]


class RandomDataGenerator(random.Random):
    def some(self, options: list, max_size: int = 3) -> list:
        return self.choices(options, k=self.randint(0, max_size))

    def maybe(self, value):
        return value if self.random() < 0.85 else None

    def counters(self, names: list[str], prefix: str = "") -> dict:
        return {prefix + name: self.choice(COUNTS) for name in names}

    def post_id(self) -> str:
        return "viral" if self.random() < 0.2 else f"p{self.randrange(120)}"

    def links(self) -> list:
        types = ["replied_to", "replied_to", "retweeted", "quoted", None]
        return self.some(
            [
                {"type": self.choice(types), "id": self.maybe(self.post_id())}
                for _ in range(5)
            ]
            + [None]
        )

    def mentions(self) -> list:
        return self.some(
            [{"id": self.choice(USERS), "username": "x"} for _ in range(4)]
            + [{"start": "1"}, None]
        )

    def with_copies(self, rows: list) -> list:
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * 20
        )
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))


def _make_api_post(dice: RandomDataGenerator, post_id: str | None) -> dict:
    invalid_timestamps = [
        "2024-01-32T00:00:00.000Z",
        "2024-01-05T24:00:00.000Z",
        "2024-01-05 10:00:00",
        None,
    ]
    return {
        "id": post_id,
        "text": dice.choice(TEXTS),
        "author_id": dice.choice(USERS),
        "created_at": dice.choice(
            [
                *map(wire_time, TIMESTAMPS),
                "2024-01-04T00:00:00.000Z",
                *invalid_timestamps,
            ]
        ),
        "lang": dice.choice(["en", "en", "en", "EN", None]),
        "edit_history_tweet_ids": dice.maybe(dice.some(["p1", None])),
        "referenced_tweets": dice.maybe(dice.links()),
        "attachments": dice.maybe({"media_keys": dice.maybe(dice.some(MEDIA_KEYS))}),
        "entities": dice.maybe({"mentions": dice.mentions()}),
        "geo": dice.maybe({"place_id": dice.choice(PLACES)}),
        "public_metrics": dice.maybe(dice.counters(schemas.POST_COUNTERS.names)),
    }


def _make_api_user(dice: RandomDataGenerator) -> dict:
    return {
        "id": dice.choice([*USERS, 10]),
        "username": dice.choice(USERS),
        "description": dice.choice(TEXTS),
        "pinned_tweet_id": dice.choice([[], "p1", 7, None]),
        "public_metrics": dice.counters(schemas.USER_COUNTERS.names),
    }


def _make_api_media(dice: RandomDataGenerator) -> dict:
    return {"media_key": dice.choice(MEDIA_KEYS), "type": dice.choice(MEDIA_TYPES)}


def _make_api_place(dice: RandomDataGenerator) -> dict:
    names = {"full_name": dice.choice(TEXTS), "country": dice.choice(COUNTRIES)}
    return {
        "id": dice.choice(PLACES),
        **names,
        "geo": dice.maybe({"bbox": [1.5, -2, 3.25, 4.0], "properties": {}}),
    }


def _maybe_corrupt_json(dice: RandomDataGenerator, document: dict) -> str:
    text = json.dumps(
        document, ensure_ascii=dice.random() < 0.5, indent=dice.choice([None, None, 1])
    )
    return dice.choice(
        [text] * 30
        + [text[:-5], "error" + text, text + text, f"[{text}]", " \t", "{}", "null"]
    )


def _make_feed_lines(dice: RandomDataGenerator) -> list[dict]:
    edge_case_overrides = [{}] * 12 + [
        {"id": 12345678901234567890},
        {"text": True},
        {"lang": 1.5},
        {"lang": "1.5", "text": "[true]"},
        {"hashtags": "#a"},
        {"batch_id": 2**31},
        {
            "extra": {"deep": {"er": None, "empty": {}}, "list": [{"a": 1}]},
            "geo_place_id": 1,
        },
        {
            "entities": {
                "mentions": [
                    "{'id': '7', 'start': 0}",
                    '{"username": "o\'x", "end": 4}',
                    {"id": 8},
                ]
            }
        },
        {"entities": {"mentions": ["nobody"]}},
    ]
    rows = []
    for i in range(160):
        enrichment = {
            "batch_id": dice.maybe(dice.randrange(8)),
            "hashtags": dice.maybe(dice.some(HASHTAGS)),
            "user": dice.maybe(_make_api_user(dice)),
            "media": dice.maybe(_make_api_media(dice)),
            "place": dice.maybe(_make_api_place(dice)),
        }
        record = (
            _make_api_post(dice, dice.maybe(dice.post_id()))
            | enrichment
            | dice.choice(edge_case_overrides)
        )
        value = rows[-1]["value"] if i % 10 == 9 else _maybe_corrupt_json(dice, record)
        received_at = parse_utc("2024-01-11") + timedelta(minutes=i - 80)
        rows.append({"line_id": i**2, "received_at": received_at, "value": value})
    return rows


def _make_search_pages(dice: RandomDataGenerator) -> list[dict]:
    candidate_posts = [
        _make_api_post(dice, dice.maybe(dice.post_id())) for _ in range(50)
    ]
    candidate_posts += [None, {"id": "p1", "public_metrics": {"like_count": "many"}}]
    rows = []
    for i in range(50):
        factories = {
            "users": _make_api_user,
            "media": _make_api_media,
            "places": _make_api_place,
        }
        includes = {
            name: dice.maybe([dice.maybe(factory(dice)) for _ in range(6)])
            for name, factory in factories.items()
        }
        data = dice.maybe(dice.some(candidate_posts, 8))
        page = {
            "data": data,
            "includes": dice.maybe(includes),
            "meta": {"next_token": 5},
        }
        rows.append(
            {
                "page_id": i * 3,
                "run_id": dice.choice([1, 1, 1, 2]),
                "keyword": dice.choice(["Fun", "fun"]),
                "fetched_at": parse_utc("2024-01-13") + timedelta(minutes=i - 25),
                "status_code": dice.choice([200] * 10 + [429, None]),
                "body": _maybe_corrupt_json(dice, page) if i % 20 else None,
            }
        )
    return rows


def _make_landing_posts(dice: RandomDataGenerator) -> list[dict]:
    created_at_by_post, rows = {}, []
    for i in range(300):
        post_id = dice.post_id()
        default_created_at = created_at_by_post.setdefault(
            post_id, dice.choice(TIMESTAMPS)
        )
        offset_minutes = i // 3 * 2.5 + dice.choice([0, 0, -9, 3000])
        rows.append(
            {
                "line_id": i**3 - 50,
                "received_at": parse_utc("2024-01-02 22:00")
                + timedelta(minutes=offset_minutes),
                "id": post_id,
                "created_at": dice.maybe(default_created_at) or dice.choice(TIMESTAMPS),
                "text": dice.maybe(dice.choice(TEXTS)),
                "author_id": dice.choice(USERS),
                "conversation_id": dice.choice(
                    [post_id, "viral", "viral", "p1", "gone", None]
                ),
                "in_reply_to_user_id": dice.choice(USERS + [None] * 20),
                "reply_settings": dice.choice(REPLY_SETTINGS),
                "batch_id": dice.maybe(dice.randrange(4)),
                "hashtags": dice.maybe(dice.some(HASHTAGS, 6)),
                "attachments_media_keys": dice.some(MEDIA_KEYS),
                "edit_history_tweet_ids": dice.maybe(
                    dice.some([post_id, "p1", "p2", "gone", None])
                ),
                "referenced_tweets": dice.links(),
                "entities_mentions": dice.mentions(),
                **dice.counters(schemas.POST_COUNTERS.names, "public_metrics_"),
                "user_id": dice.choice(USERS),
                "user_username": dice.maybe("usual") or dice.choice(USERS + HASHTAGS),
                "user_verified": dice.maybe(False),
                **dice.counters(schemas.USER_COUNTERS.names, "user_public_metrics_"),
                "media_media_key": dice.choice(MEDIA_KEYS),
                "media_type": dice.choice(MEDIA_TYPES),
                "geo_place_id": dice.choice(PLACES),
                "place_id": dice.choice(PLACES),
                "place_country_code": dice.choice(COUNTRIES),
                "place_place_type": dice.choice(["city", "City", None]),
                "place_geo_bbox": dice.choice(BOUNDING_BOXES),
            }
        )
    redelivered = [row | {"line_id": 10**9 + i} for i, row in enumerate(rows[:20])]
    return dice.with_copies(rows + redelivered)


def _make_stored_tweet(dice: RandomDataGenerator) -> dict:
    created_at = dice.choice(TIMESTAMPS)
    return {
        "tweet_id": dice.post_id(),
        "author_id": dice.choice([*USERS, "unknown", "other"]),
        "hashtags_list": dice.maybe(dice.some(HASHTAGS)),
        **dice.counters(schemas.POST_COUNTERS.names),
        "tweet_date": created_at,
        "who_can_reply": dice.choice(REPLY_SETTINGS),
        "media_ids": dice.maybe(dice.some([*MEDIA_KEYS, "unknown", "unknown"])),
        "tweet_location": dice.choice([*PLACES, "unknown"]),
        **get_hour_partition(dice.maybe(created_at) or dice.choice(TIMESTAMPS)),
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)

    def make_snapshots(num_rows: int, **column_values: list) -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in column_values.items()}
            for _ in range(num_rows)
        ]
        return rng.with_copies(
            [row | get_hour_partition(rng.choice(TIMESTAMPS[:8])) for row in rows]
        )

    return {
        "post_archive": [_make_api_post(rng, f"a{i}") for i in range(150)],
        "search_pages": _make_search_pages(rng),
        "feed_lines": _make_feed_lines(rng),
        "landing_posts": _make_landing_posts(rng),
        "stored_tweets": rng.with_copies([_make_stored_tweet(rng) for _ in range(150)]),
        "stored_users": make_snapshots(
            50,
            user_id=[*USERS, "idle"],
            username=USERS + HASHTAGS,
            followers_count=COUNTS,
            verified=[True, False, None],
            protected=[True, False, None],
            user_popularity=["High", "Middle", "Low", "low", "null", None],
        ),
        "stored_places": make_snapshots(
            20,
            place_id=[*PLACES, "idle"],
            place_country_code=COUNTRIES,
            place_type=["city", "poi"],
        ),
        "stored_media": make_snapshots(
            12, media_id=[*MEDIA_KEYS, "idle"], media_type=MEDIA_TYPES
        ),
        "stored_engagement": rng.with_copies(
            [{"tweet_id": rng.post_id(), "like_count": n} for n in range(40)]
        ),
        "stored_activity": rng.with_copies(
            [{"user_id": user} for user in ("a", "9", "gone", None)]
        ),
        "sentiment_labels": [
            {
                "label_id": n,
                "tweet_id": rng.post_id(),
                "sentiment": rng.choice(SENTIMENT_LABELS),
            }
            for n in range(120)
        ],
    }
