"""Synthetic test data. All rows are fictional, including the deliberately corrupted ones."""

import json
import random
from datetime import datetime, timedelta

from starsift.schemas import (
    ATTRIBUTES,
    BUSINESS_SCHEMA,
    COMPLIMENTS,
    DATASET_TABLES,
    REVIEW_SCHEMA,
    TIP_SCHEMA,
    USER_COUNTERS,
    VOTES,
    WEEKDAYS,
)

NAN = float("nan")
LONG_ID = "Ef345678901234567890123"


def _make_business(*values: object, **fields: object) -> dict:
    return dict(zip(BUSINESS_SCHEMA.names, values), **fields)


def _make_review(*values: object) -> dict:
    return dict(zip(REVIEW_SCHEMA.names, values))


def _make_tip(*values: object) -> dict:
    return dict(zip(TIP_SCHEMA.names, values))


_MAIN_BRANCH = _make_business(
    *(
        "Ab1",
        "Cafe Uno",
        "1 Main St",
        "St. Pete Beach",
        "FL",
        "33706",
        27.7253,
        -82.7412,
    ),
    stars=4.5,
    review_count=4,
    is_open=1,
    categories="Cafes, Food",
    attributes={"BikeParking": "True", "WiFi": "None"},
    hours={"Monday": "8:0-17:0"},
)
_OTHER_BRANCH = _make_business(
    "Cd2",
    "Cafe Uno",
    "2 High St",
    "Oak Park",
    "XMS",
    "00002",
    1.005,
    -75.125,
    4.5,
    1,
    2,
)
_BOOKSHOP = _make_business(
    LONG_ID,
    "Quiet Books",
    "",
    "Wilkes-Barre",
    "PA",
    "18701",
    None,
    None,
    3.0,
    0,
    0,
    "None",
)
_MAIN_CHECKINS = "2021-01-01 09:00:00, 2021-01-01 18:30:00, 2021-01-04 12:00:00"

# Two cafe branches and a bookshop: small enough to compute every expected result by hand.
CAFE_ROWS = {
    "businesses": [_MAIN_BRANCH, _OTHER_BRANCH, _BOOKSHOP, _BOOKSHOP],
    "checkins": [
        {"business_id": "Ab1", "date": _MAIN_CHECKINS},
        {"business_id": "Ab1", "date": _MAIN_CHECKINS},
        {"business_id": "Cd2", "date": "2019-12-30 10:00:00, 2021-01-01 11:00:00"},
    ],
    "reviews": [
        _make_review("Rv1", "Ux1", "Ab1", 5.0, "2021-01-01 10:00:00", "great", 1, 0, 0),
        _make_review("Rv2", "Uy2", "AB1", 5.0, "2021-01-01 20:00:00", "None", 0, 0, 0),
        _make_review("Rv3", "Ux1", "Cd2", 5.0, "2021-01-01 12:00:00", "good", 0, 1, 0),
        _make_review("Rv4", "Uy2", "Ab1", 2.0, "2021-01-04 13:00:00", "slow", 0, 0, 1),
        _make_review("Rv5", "Ux1", "Ab1", 1.0, "not a date", "lost", 0, 0, 0),
        {},
    ],
    "user_profiles": [
        {
            "user_id": "Ux1",
            "name": "Ann",
            "member_since": "2015-06-01 08:00:00",
            "friends": "None",
            "elite": "",
            "average_stars": 4.0,
            **dict.fromkeys(USER_COUNTERS + COMPLIMENTS, 1),
        },
        {"user_id": "Uy2", "name": "None", "average_stars": 3.5},
    ],
    "tips": [
        _make_tip("Ux1", "Ab1", "2021-01-01 09:30:00", "try the pie", 0),
        _make_tip("Ux1", "Ab1", "2021-01-01 09:30:00", "try the pie", 0),
        _make_tip("uX1", "CD2", "2021-01-01 11:30:00", "None", 1),
        _make_tip("Uy2", "Cd2", "2019-12-30 10:30:00", "cash only", 0),
        _make_tip("Ghost", "Ab1", "2021-01-04 12:30:00", "busy", 0),
    ],
}

_EDGE_CASE_IDS = [None, "", "None", "NA", "na", LONG_ID]
_BUSINESS_IDS = ["Hot"] * 9 + [
    "HOT",
    "hot ",
    "É1",
    "é1",
    *_EDGE_CASE_IDS,
    *(f"B{n}" for n in range(12)),
]
_USER_IDS = ["Busy"] * 9 + [
    "BUSY",
    " busy",
    *_EDGE_CASE_IDS,
    *(f"U{n}" for n in range(14)),
]
_REVIEW_IDS = ["Twice", "TWICE", *_EDGE_CASE_IDS, *(f"R{n}" for n in range(40))]
_STARS = [1.0, 2.0, 3.0, 4.0, 5.0] * 3 + [None, NAN, 0.0, 3.5, 10.0, 3e9]
_COUNTS = [0, 1, 2, 7, 300] * 8 + [None, -1, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1]
_NAMES = ["Cafe Uno"] * 4 + ["CAFE-UNO", "Zoë's", "apple", "!!", "", "None", None]
_TEXTS = [
    None,
    "",
    " ",
    "None",
    "none",
    'He said "Crêpe"\n\\ crêpe',
    "don't 2x 😀",
    "寿司 good",
]
_CITIES = [
    *(
        "Oak Park",
        "oak",
        "Oaks",
        "Ooak",
        "Oka",
        "Öak",
        "Oa",
        "O",
        "29 Palms",
        "Salt City North",
    ),
    *("A city\tB", " Park City", "ST. ELM-VALE twp", "<a>  b", "", "None", None),
]
_CATEGORIES = [
    "Food",
    "Food, Bars",
    "bars,,Food ,Food",
    "Books , none",
    " ",
    "",
    "None",
    None,
]
_OPENING_HOURS = [
    "8:0-17:0",
    "9:30-9:30",
    "17:0-2:0",
    "0:0-0:0",
    "08:05-12:00",
    "24:0-1:0",
    "8-17",
    None,
]
_COORDINATES = [
    *(
        (1.005, -75.125),
        (1.006, -75.125),
        (1.0094, -75.125),
        (1.0096, -75.125),
        (-0.001, 0.001),
    ),
    *(
        (90.0, 0.0),
        (89.999, 120.0),
        (0.0, 180.0),
        (0.0, -179.999),
        (999.0, 999.0),
        (NAN, 1.0),
    ),
    (None, None),
]
_DAYS = [
    "2019-12-30",
    "2020-12-25",
    "2021-01-01",
    "2021-01-03",
    "2021-03-14",
    "2022-02-28",
]
_TIMES = [
    "00:00:00",
    "01:59:59",
    "02:00:00",
    "02:30:00",
    "03:00:01",
    "17:00:00",
    "23:59:59",
]
_MALFORMED_DATES = [
    "",
    "None",
    "2021-02-30 10:00:00",
    "2021",
    "2021-1-1",
    "\t2021-01-01",
    "03/14/2021",
]
_MALFORMED_LINES = [
    *(
        "",
        "   ",
        "\t",
        "{}",
        " {} ",
        "7",
        "null",
        "[]",
        '[{"a":1}]',
        "retrying",
        '{"a":"cut',
    ),
    *(
        '{"a":1} trailing',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        "{'a':1}",
        '{"mark":1,"a":null}',
    ),
    '{"stars":"4","useful":1.0,"funny":99999999999999999999,"cool":3,"text":{"a": [1, 2]}}',
    '{"Stars":2,"stars":4,"review_id":12345678901234567890123,"user_id":true,"business_id":7}',
    '{"attributes":"none","hours":{"Monday":null,"a.b":"\\u00e9"},"business_id":null,"mixed":[]}',
    '{"attributes":{"Late":{"x": true},"Seats":12},"hours":[],"mixed":1e2,"cool":"","funny":[1]}',
]


class _EdgeCaseRowGenerator:
    """Generate rows from small pools of edge-case values, so keys and dates often collide."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def date(self) -> str:
        day, time = self.pick(_DAYS), self.pick(_TIMES)
        edge_cases = [
            day,
            f"{day}T{time}",
            f" {day} {time} ",
            f"{day} 24:00:00",
            self.pick(_MALFORMED_DATES),
        ]
        return self.pick([f"{day} {time}"] * 12 + edge_cases)

    def businesses(self) -> dict:
        attributes = {
            name: self.pick(["True", "'free'", "None", "", None]) for name in ATTRIBUTES
        }
        hours = {day: self.pick(_OPENING_HOURS + [None] * 8) for day in WEEKDAYS}
        return _make_business(
            self.pick(_BUSINESS_IDS + [f"Quiet{n}" for n in range(15)]),
            self.pick(_NAMES),
            self.pick(["1 Main St"] * 3 + ["1 MAIN ST.", "-", "None", None]),
            self.pick(_CITIES),
            self.pick(["PA"] * 8 + ["pa", "XMS", "XX", "None", None]),
            self.pick(["18701"] * 5 + ["", "None", None]),
            *self.pick(_COORDINATES),
            self.pick(_STARS),
            self.pick(_COUNTS),
            self.pick([1] * 8 + [0, 0, 2, -1, None]),
            self.pick(_CATEGORIES),
            self.pick([attributes, {}, None]),
            self.pick([hours, hours, None]),
        )

    def checkins(self) -> dict:
        visits = self.pick([", ", ","]).join(
            self.date() for _ in range(self.pick([1, 2, 6]))
        )
        date = self.pick([visits] * 8 + [visits + ",", "", None])
        return {"business_id": self.pick(_BUSINESS_IDS + ["Unlisted"]), "date": date}

    def reviews(self) -> dict:
        ids = map(
            self.pick,
            (_REVIEW_IDS, _USER_IDS + ["Ghost"], _BUSINESS_IDS + ["Unlisted"]),
        )
        date = self.pick([self.date()] * 15 + [None])
        votes = (self.pick(_COUNTS) for _ in VOTES)
        return _make_review(*ids, self.pick(_STARS), date, self.pick(_TEXTS), *votes)

    def user_profiles(self) -> dict:
        friends = (
            self.pick(_USER_IDS + ["Ghost"]) or "" for _ in range(self.pick([1, 1, 3]))
        )
        return {
            "user_id": self.pick(_USER_IDS),
            "name": self.pick(_NAMES),
            "member_since": self.pick([self.date()] * 7 + [None]),
            "friends": self.pick([", ".join(friends)] * 3 + ["None", None]),
            "elite": self.pick(
                ["2021", "2019, 2021,2021", "21,20210, 2020x", "", "None", None]
            ),
            "average_stars": self.pick(_STARS),
            **{name: self.pick(_COUNTS) for name in USER_COUNTERS + COMPLIMENTS},
        }

    def tips(self) -> dict:
        ids = map(self.pick, (_USER_IDS + ["Ghost"], _BUSINESS_IDS + ["Unlisted"]))
        date = self.pick([self.date()] * 15 + [None])
        return _make_tip(*ids, date, self.pick(_TEXTS), self.pick(_COUNTS))

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(with_duplicates, len(with_duplicates))

    def updates(self, table: str, count: int) -> list[dict]:
        updates = []
        for update_id in range(count):
            row = self.pick(updates[-3:] + [getattr(self, table)()] * 4)
            changed_at = datetime(2023, 3, 12) + timedelta(
                minutes=30 * self.random.randrange(12)
            )
            updates.append({**row, "update_id": update_id, "changed_at": changed_at})
        return self.with_repeats(updates)

    def json_lines(self) -> list[dict]:
        lines = [
            (name, line)
            for name in [*DATASET_TABLES, "Review"]
            for line in _MALFORMED_LINES
        ]
        for dataset, table in DATASET_TABLES.items():
            records = (json.dumps(getattr(self, table)()) for _ in range(12))
            lines += [(dataset, record.replace("NaN", "null")) for record in records]
        return [
            {
                "line_id": line_id,
                "dataset": dataset,
                "file_name": f"week-{line_id % 2}.json",
                "received_at": datetime(2023, 1, 2 + 7 * (line_id % 2), 23, 30),
                "raw_line": line,
            }
            for line_id, (dataset, line) in enumerate(self.with_repeats(lines))
        ]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all eight tables with nulls, duplicates, hot keys, edge values and all-null rows."""
    generator = _EdgeCaseRowGenerator(seed)
    row_counts = {
        "businesses": 90,
        "checkins": 60,
        "reviews": 300,
        "user_profiles": 50,
        "tips": 80,
    }
    tables = {
        table: generator.with_repeats(
            [getattr(generator, table)() for _ in range(count)] + [{}, {}]
        )
        for table, count in row_counts.items()
    }
    return {
        **tables,
        "business_updates": generator.updates("businesses", 80),
        "review_updates": generator.updates("reviews", 60),
        "json_lines": generator.json_lines(),
    }
