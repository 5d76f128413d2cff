"""Generate small input tables covering the edge cases that the schemas allow.

All values are synthetic, and the invalid JSON and CSV records are malformed on purpose.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tarnworks.sources.tables import SCHEMAS, table_schema

# Datasets that every job is tested on.
SMALL_DATASETS = ("sf0.001", "odd_rows", "no_rows")

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NAN = float("nan")

TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\",
        '\\"',
        "\\N",
        "null",
        "#1",
    ),
    *(
        "tab\t",
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "\n",
        "nul\0",
        f"{BOM}marked",
    ),
    *("café", "cafe\u0301", "CAFÉ", "～", "\U0001f3d4", "Zebra", "apple"),
]
DATES = [
    *(
        "1000-1-1",
        "1582-10-10",
        "1881-12-31",
        "1882-01-01",
        "1899-12-31",
        "1900-1-1",
        "1960-06-15",
    ),
    *(
        "1999-12-31",
        "2000-02-29",
        "2009-9-9",
        "2010-1-1",
        "2019-12-31",
        "2025-12-31",
        "2026-2-20",
    ),
    *(
        "9999-12-31",
        "0999-01-01",
        "1900-02-29",
        "2014",
        "2014-09",
        "2014-13-01",
        "2014-00-10",
    ),
    *(
        "23/09/2014",
        " 2014-09-23",
        "2014-09-23\n",
        "2014-09-23T10:00",
        "2014-009-23",
        "",
        "n/a",
    ),
]
GENRE_TEXTS = [
    *(
        "[1]",
        "[2, 1]",
        "[1, 1, 3]",
        "[4, 5]",
        "[2, 99]",
        "[6]",
        "['3']",
        "[-5, 1.5,]",
        "[007]",
    ),
    *(
        "[]",
        "",
        " ",
        ",,",
        "1;2",
        "[9223372036854775807, 9223372036854775808]",
        "[٣, 0]",
    ),
]
GENRES = [
    *(
        (1, "Drama"),
        (1, "Drama"),
        (2, "comedy"),
        (2, "Comedy"),
        (2, None),
        (3, "Drama"),
        (4, ""),
    ),
    *(
        (5, "～"),
        (5, "\U0001f3d4"),
        (6, None),
        (None, "Lost"),
        (7, "Spy"),
        (2**63 - 1, "Vast"),
    ),
]
LANGUAGES = [
    *(
        ("en", "English"),
        ("en", "English"),
        ("gb", "English"),
        ("fr", "French"),
        ("fr", "Gallic"),
    ),
    *(
        ("xx", None),
        (None, "Nowhere"),
        ("", "Blank"),
        (None, None),
        ("#", " "),
        ("\0", "Nul"),
    ),
    *((f"l{number}", f"Tongue {number}") for number in range(12)),
]
WORDS = [
    *(
        prefix + suffix
        for prefix in ("stor", "cra", "gla", "rid")
        for suffix in "abcdefghijkl"
    ),
    *("The", "with", "WITH", "it's", "abc1defg", "Étés", "cafe\u0301s", "山" * 4),
    "\U00020000" * 3,
    "\U00020000" * 4,
]
SEPARATORS = [
    " ",
    " ",
    " ",
    ". ",
    "! ",
    "?  ",
    ".",
    "\n",
    "\r\n",
    ", ",
    ".\t",
    "\u00a0",
    "-",
]
ROUTES = ["A-1", "B-2", "C-3", "a-1", "A-1 ", "", "～", "\U0001f3d4"]
CLIMBERS = ["guest", "guest", "guest", "Guest", "", *(f"c{n}" for n in range(8))]
DAYS = [
    *(datetime(2025, 12, day) for day in (28, 29, 31)),
    *(datetime(2026, 1, day) for day in (1, 4, 5, 15, 19, 20)),
    datetime(2026, 3, 8),
]
TIMES_OF_DAY = [timedelta(hours=h) for h in (0, 2.5, 12, 13)] + [
    timedelta(1, microseconds=-1)
]

UPLOAD_HEADERS = [
    *(
        "id,timestamp,climber_id,rating,remark",
        f"{BOM}ID,Timestamp, Climber ID ,Rating,Remark",
    ),
    *("id,id,ID,rating,Rating ,,", f'{BOM}"id","a,b"', 'wrongly "quoted', ""),
]
UPLOAD_FIELDS = [
    ["1", "2", "007", "", '""', '"3"', "-1", " 4", "9" * 18, "1" * 19, "٣"],
    [
        *(
            "2026-01-05 09:30:00",
            "2026-03-08 02:30:00",
            '"2026-01-05 23:59:59"',
            "",
            "soon",
        ),
        *(
            "2026-01-05 24:00:00",
            "2026-02-30 10:00:00",
            "2026-1-5 09:30:00",
            "2026-01-05T09:30:00",
        ),
        *("2026-01-05 23:59:60", "0000-01-01 00:00:00"),
    ],
    ["c1", "", " c1", '"c,2"'],
    ["5", "05", "1", "10", "", "4.5", "+3", "9" * 9, "1" * 10],
    [
        "fine",
        "",
        '"a ""b"", c"',
        "back\\",
        '"end\\"',
        'stray " quote',
        '"open',
        '"shut"x',
        "a,b",
    ],
]
UPLOAD_PATHS = [
    *(
        f"store_id={key}/year=2026/month=1/day=05/{{}}.csv"
        for key in ("007", "7", "a b+%41", "")
    ),
    "store_id=007/year=x/month=1/day=1234567890/{}.csv",
    "store_id=007/year=2026/month=01/day=06/_{}.csv",
    "store_id=007/year=2026/month=01/day=05/{}.CSV",
    "store_id=007/year=2026/month=01/day=05/{}.csv.tmp",
    "store_id=007/year=2026/month=01/day=05/old.csv/{}.csv",
    "copy/store_id=007/year=2026/month=01/day=05/{}.csv",
]
LOOKUP_FILES = {
    "route_closures.csv": (
        "Route ID,Start date,End date,Reason\r\nA-1,2025-12-29,2026-1-4,Ice\r\n\r\n"
        'A-1,2026-01-01,2026-01-15,"Rock, loose"\nA-1,2026-01-01,2026-01-15,"Rock, loose"\n'
        'B-2,2026-01-20,2026-01-01,Swap\nB-2,2026-2-30,2026-03-09,""\n,2025-01-01,2027-01-01,x\n'
        'C-3,1000-1-1,9999-12-31,\nB-2,2026-01-05,2026-01-05\nB-2,2026-01-05,2026-01-05,a"b\n'
        'B-2, 2026-01-19,2026-01-19,Padded\n"B-2","2026-03-08",2026-3-8,One day'
    ),
    "stores.csv": (
        f"{BOM}Store ID,Store Name,salesArea,Opened-On\n007,Peak,West,2020-1-1\n007,Base,West,\n"
        '007,,West,\n7,"",East,\n0,"Web, ""main""",,\n,Nameless,,\n001,Short\n \n'
    ),
    "guides.csv": 'GuideID,guide id,,"a.b`c",GPSTrack2Url\n007,7,,x,y\n7,7,"",x,y\n7,7,,x,y\n1,2\n',
    "routes.csv": "ROUTE_ID,Length (km)",
    "notes.txt": "Not, a, table\n",
}


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write all input tables with nulls, duplicates, ties and skewed keys."""
    generator = _TableGenerator(random.Random(seed))
    write_tables(output_dir, {name: getattr(generator, name)() for name in SCHEMAS})


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write every input table as Parquet, leaving those not in `tables` empty."""
    for name in SCHEMAS:
        schema = to_arrow_schema(table_schema(name))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


class _TableGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.chance = rng

    def pick(self, values):
        return None if self.chance.random() < 0.08 else self.chance.choice(values)

    def time(self):
        return self.chance.choice(DAYS) + self.chance.choice(TIMES_OF_DAY)

    def with_copies(self, rows):
        rows = (
            rows
            + self.chance.choices(rows, k=len(rows) // 5)
            + rows[:1] * (len(rows) // 4)
        )
        self.chance.shuffle(rows)
        return rows

    def overview(self):
        words = self.chance.choices(WORDS, k=self.chance.choice([0, 1, 3, 6, 12]))
        return "".join(word + self.chance.choice(SEPARATORS) for word in words)

    def films(self):
        codes = ["en"] * 8 + ["EN", "en ", "zz", *(code for code, _ in LANGUAGES)]
        dates = DATES + ["1995-5-5", "2005-05-05"] * 8 + ["2015-1-20"] * 25
        rows = [
            (
                self.pick([*range(250), -1, 2**63 - 1]),
                self.pick(TEXTS),
                self.pick(TEXTS),
                self.pick(codes),
                self.pick([self.overview()] * 5 + [self.chance.choice(TEXTS)]),
                self.pick(dates),
                self.pick(GENRE_TEXTS),
                self.pick([0.0, 1.5, 10.0, 10.000001, -3.0, 1e-300, NAN, float("inf")]),
            )
            for _ in range(400)
        ]
        long_text = 'A "long" saga, told twice. ' * 600
        rows += [(1, "", "Long", "en", long_text, "1975-1-1", "[1]", 1.0), (None,) * 8]
        return self.with_copies(rows)

    def genres(self):
        return GENRES

    def languages(self):
        return LANGUAGES

    def feed(self, count, make_payload):
        edge_times = [
            datetime.min,
            datetime(1970, 1, 1),
            datetime(1969, 12, 31, 23, 59, 59, 999999),
        ]
        ids = [*range(60), 2**63 - 1]
        rows = [
            (
                self.pick(ids),
                self.pick([self.time()] * 15 + edge_times),
                *make_payload(),
            )
            for _ in range(count)
        ]
        rows_with_redeliveries = rows + self.chance.choices(rows, k=count // 4)
        return self.with_copies([(*row, self.time()) for row in rows_with_redeliveries])

    def sale(self):
        return (
            self.pick(ROUTES),
            self.pick([1, 2]),
            self.pick([0, 500, 500, -500, 2**40]),
        )

    def sales_stores(self):
        stores = ["007", "007", "007", "7", "0", "001", "", "999"]
        return self.feed(
            250, lambda: (self.pick(CLIMBERS), self.pick(stores), *self.sale())
        )

    def sales_website(self):
        return self.feed(150, lambda: (self.pick(CLIMBERS), *self.sale()))

    def sales_vendors(self):
        return self.feed(100, lambda: (self.pick(TEXTS), *self.sale()))

    def feedback(self):
        def make_review():
            feed = self.chance.choice(
                ["climbers", "climbers", "website", "Climbers", "stores"]
            )
            return feed, *map(self.pick, (CLIMBERS, ROUTES, [1, 5, 10], TEXTS))

        return self.feed(100, make_review)

    def social_posts(self):
        def make_post():
            feed = self.chance.choice(
                ["careers", "friends", "photos", "Careers", "a/b=c", ""]
            )
            words = [
                "ice",
                "ICE",
                " ice ",
                "\tice",
                "",
                " ",
                "rock",
                "Été",
                "a",
                "b",
                "c",
            ]
            tags = [self.pick(words) for _ in range(self.chance.randrange(6))]
            return feed, self.pick(CLIMBERS), self.pick(TEXTS), self.pick([tags])

        return self.feed(120, make_post)

    def field_readings(self):
        feeds = ["telemetry_climbers", "telemetry_guides", "weather_routes", "other"]

        def make_reading():
            feed = self.chance.choice(feeds)
            gps = {
                "lat": self.pick([1.5]),
                "lon": None,
                "altitude_m": self.pick([-5, 900, None]),
            }
            pulse = [self.pick([60, 180]) for _ in range(self.chance.randrange(3))]
            weather = {
                key: self.pick([-4.5, 30.0, NAN, NAN]) for key in ("temp_c", "wind_kmh")
            }
            nested_fields = (
                self.pick([value, None]) for value in (gps, pulse, weather)
            )
            return feed, self.pick(CLIMBERS), self.pick(ROUTES[:3]), *nested_fields

        return self.feed(150, make_reading)

    def store_feedback_files(self):
        def make_csv():
            lines = [self.chance.choice(UPLOAD_HEADERS)]
            for _ in range(self.chance.choice([0, 5, 25])):
                record = ",".join(
                    self.chance.choice(values) for values in UPLOAD_FIELDS
                )
                lines.append(
                    self.chance.choice(
                        [record] * 6 + [lines[-1], "", " ", "1,2", ",,,,"]
                    )
                )
            line_ending = self.chance.choice(["\n", "\r\n"])
            return line_ending.join(lines) + self.chance.choice([line_ending, ""])

        paths = [path.format(index) for index, path in enumerate(UPLOAD_PATHS * 3)]
        contents = ["", BOM, *(make_csv() for _ in paths[2:])]
        return [
            (path, text, self.time())
            for path, text in zip(paths, contents, strict=True)
        ]

    def lookup_files(self):
        return list(LOOKUP_FILES.items())

    def event_body(self):
        flows = ["extract-load", "transform-demo"] * 4 + [
            "transform",
            "llm",
            "Transform",
            "",
        ]
        runs = [f"r{n}" for n in range(25)]
        data = {
            "flow": self.pick(flows),
            "run": self.pick(runs),
            "author": self.pick(["ana", "bo", "", "100%s"]),
            "triggered_by": self.pick([*runs, None, "unknown"]),
            "error": self.pick(
                ["timed out", "x" * 5000 + " Out of memory", "puzzling"]
            ),
        }
        text = json.dumps({"data": data})
        edge_cases = [
            json.dumps({"meta": {"flow": "transform"}, "data": data}, indent=1),
            text.replace("-", "\\u002d"),
            *(
                json.dumps(data),
                json.dumps({"data": [data]}),
                f"[{text}]",
                "null",
                "",
                None,
            ),
            *(
                text[:-1],
                text[:30],
                text + "}",
                f"{text},{text}",
                text.replace('"', "'"),
            ),
        ]
        return self.chance.choice(edge_cases) if self.chance.random() < 0.25 else text

    def run_events(self):
        types = ["FlowRunStart", "FlowRunSuccess", "FlowRunError"] * 3 + [
            "flowrunsuccess",
            "Other",
        ]
        rows = []
        for event_id in self.chance.sample(range(-100, 10_000), 700):
            event_time = self.time() + timedelta(hours=self.chance.choice([0, 0, 1, 2]))
            delay = timedelta(days=self.chance.choice([0, 0, 0, 0, 2, 40]))
            workspace = self.chance.choice([1, 1, 1, 2, 3])
            event_type = self.chance.choice(types)
            rows.append(
                (
                    event_id,
                    event_time,
                    workspace,
                    event_type,
                    self.event_body(),
                    event_time + delay,
                )
            )
        for step in range(70):
            body = json.dumps(
                {"data": {"run": f"s{step}", "triggered_by": f"s{step - 1}"}}
            )
            rows.append((20_000 + step, DAYS[0], 4, "FlowRunStart", body, DAYS[0]))
        return self.with_copies(rows)

    def lineitem(self):
        rows = [
            (
                self.chance.choice([0] * 10 + [*range(30)]),
                self.pick(range(12)),
                self.pick(range(4)),
            )
            for _ in range(120)
        ]
        return self.with_copies([*rows, (99, None, 1)])

    def part(self):
        return [(key, None if key == 3 else TEXTS[key]) for key in range(10)]
