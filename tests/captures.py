"""Small input datasets covering edge cases. All text is synthetic, and much of it malformed."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedclean.rules import PLACEHOLDERS
from tests import rows
from tests.rows import DAY, HOUR

SCHEMAS = {
    "raw_pins": rows.RECORD_SCHEMA,
    "pin_requests": rows.REQUESTS,
    "pin_messages": rows.MESSAGE_SCHEMA,
    "archive_objects": rows.OBJECT_SCHEMA,
    "served_pins": rows.SERVING_SCHEMA,
    "scheduled_runs": rows.ATTEMPT_SCHEMA,
    "placeholder_rules": rows.RULE_SCHEMA,
    "pin_arrivals": rows.ARRIVAL_SCHEMA,
    "takedown_requests": rows.TAKEDOWNS,
}

_EDGE_CASE_TEXTS = [
    "",
    " ",
    "Café",
    "Café",
    'Say "hi"\n\\',
    "\U0001f9f6",
    "Ａ",
    "{brace",
    "[1]",
]
_LONG_TAG_LIST = ",".join(f"t{i}" for i in range(150))
_FIELD_VALUES = {
    "category": [
        "kites",
        "kites",
        "Kites",
        "kites ",
        "",
        "007",
        "ink/brush",
        "a=b%20&é",
    ],
    "index": [0, -1, 2**31 - 1],
    "unique_id": ["hot-0"] * 6
    + ["a-b", "a_b", "A-B", "", "x/y", "Ａ", "\U0001f9f6", "p1", "p2", "p3", "p4"]
    + [
        "0b9fdba7-0000-4000-8000-09b4e1361ca5",
        "0b9fdba7-0000-4000-8000-09b4e1361ca5\n",
    ],
    "title": [
        "One",
        "One",
        "One",
        *_EDGE_CASE_TEXTS,
        PLACEHOLDERS["title"],
        PLACEHOLDERS["follower_count"],
    ],
    "description": ["Text", "Text", "", "long " * 5000, PLACEHOLDERS["description"]],
    "follower_count": [
        "0",
        "1k",
        "1000",
        " 1.005k ",
        "3B",
        "5K",
        "1kk",
        "7\n",
        "99999999999B",
    ]
    + ["9223372036.854775807B", PLACEHOLDERS["follower_count"]],
    "tag_list": [
        "a,b",
        "a,b",
        " A , b,,a",
        "É,é,c d",
        "",
        ",",
        "solo",
        "b,ａ,\U0001f9f6",
    ]
    + [_LONG_TAG_LIST, PLACEHOLDERS["tag_list"]],
    "is_image_or_video": [
        "image",
        " image ",
        "multi-video(story page format)",
        "Video",
        "x()",
    ],
    "image_src": ["", "HTTP://x", "missing.png", PLACEHOLDERS["image_src"]] * 20
    + [f"https://images.example/{i}" for i in range(150)],
    "downloaded": [0, 0, 1, -2],
    "save_location": [
        "Local save in /data/kites",
        "Local save in Local save in /data/",
        " /x",
    ],
}

# Offsets from the start of a day that fall on or next to the time boundaries used by the jobs.
_TIME_OFFSETS_SECONDS = [
    0,
    0,
    -1e-6,
    1,
    60,
    60.000001,
    61,
    600,
    600.000001,
    1800,
    HOUR,
    HOUR + 1e-6,
    9 * HOUR,
]
_DAY_OFFSETS = [-11, -10, -7, -1, 0, 0, 0, 1, 2]
_ARRIVAL_OFFSETS_SECONDS = [
    -365 * DAY,
    0,
    365 * DAY,
    *(2 * DAY + offset for offset in _TIME_OFFSETS_SECONDS),
]

_TAKEDOWN_IDS = [
    "a-b",
    "a-b",
    "",
    None,
    "p1",
    "P2",
    "p3 ",
    "x/y",
    "\U0001f9f6",
    "never seen",
]

_EDGE_CASE_VALUES = [
    None,
    7,
    -7.9,
    True,
    "7",
    " +7 ",
    "7.9",
    "",
    2**31,
    10**20,
    [1],
    {"z": 1, "a": 2},
]
_NON_OBJECT_BODIES = ["", " ", "null", "17", '"text"', "[]", "{'a': 1}", "a=1&b=2"]
_MALFORMED_OBJECT_KEYS = [
    "raw_data/year=2024/month=02/day=30/a.json",
    "raw_data/year=2024/month=1/day=05/a.json",
    "raw_data/year=2024/month=01/day=05/deeper/a.json",
    "raw_data/year=2024/month=01/day=05/a.json.tmp",
    "raw_data/year=2024/month=01/day=05/a.json\n",
    "raw_data/unsorted/a.json",
]


class _RandomDataGenerator(random.Random):
    def seconds(self) -> float:
        return self.choice(_DAY_OFFSETS) * DAY + self.choice(_TIME_OFFSETS_SECONDS)

    def members(self, null_rate: float = 0.0) -> dict:
        return {
            name: None if self.random() < null_rate else self.choice(values)
            for name, values in _FIELD_VALUES.items()
        }

    def body(self) -> str:
        payload, draw = self.members(), self.random()
        if draw < 0.25:
            payload[self.choice([*payload, "index", "Title", "extra"])] = self.choice(
                _EDGE_CASE_VALUES
            )
        elif draw < 0.3:
            del payload[self.choice(list(payload))]
        text = json.dumps(
            payload, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        if draw > 0.9:
            return self.choice(
                [*_NON_OBJECT_BODIES, text[:-1], f"{text} x", text * 2, f"[{text}]"]
            )
        return text


def _generate_edge_case_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    records = [
        rows.record(seq, rng.seconds(), **rng.members(0.1))
        | {"unique_id": rng.choice(_FIELD_VALUES["unique_id"])}
        for seq in rng.sample(range(-50, 10**6), 300)
    ]
    payloads = [
        None,
        b"\xff{}",
        b'{"title": "\xed\xa0\x80"}',
        *(rng.body() for _ in range(297)),
    ]
    offsets = rng.sample(
        [*range(65_400, 65_700), *range(2**40, 2**40 + 50)], len(payloads)
    )
    keys = _MALFORMED_OBJECT_KEYS + [
        f"{rows.at(day * DAY):raw_data/year=%Y/month=%m/day=%d}/{name}.json"
        for day in sorted(set(_DAY_OFFSETS))
        for name in ("hot_0", "a_b", "A_B", "", "p1", "p1_copy", "Ａ", "\U0001f9f6")
    ]
    serving_rows = [
        rng.members(0.15)
        | {
            "follower_count": rng.choice([None, 1000, 2**63 - 1]),
            "downloaded": rng.choice([None, True, False]),
        }
        for _ in range(100)
    ]
    rules = [*PLACEHOLDERS.items(), ("title", ""), ("title", ""), ("unique_id", "p1")]
    rules += [
        ("Title", "One"),
        ("downloaded", "0"),
        (None, "image"),
        ("category", None),
    ]
    return {
        "raw_pins": records + rng.choices(records, k=40),
        "pin_requests": [
            rows.make_request(i, rng.body() if i else None, rng.seconds())
            for i in range(200)
        ],
        "pin_messages": [
            rows.make_message(offset, payload, rng.seconds(), rng.choice([0, 0, 1, 7]))
            for offset, payload in zip(offsets, payloads, strict=True)
        ],
        "archive_objects": [
            rows.make_archive_object(key, rng.body(), rng.seconds()) for key in keys
        ],
        "served_pins": serving_rows + rng.choices(serving_rows, k=30),
        "scheduled_runs": [
            {
                "run_id": run_id,
                "run_date": date(2024, 1, 6)
                + timedelta(days=rng.choice([*_DAY_OFFSETS, -5, 30])),
                "started_ts": rows.at(
                    2 * DAY + _TIME_OFFSETS_SECONDS[run_id % len(_TIME_OFFSETS_SECONDS)]
                ),
                "outcome": rng.choice(["success", "failed", "Success", None]),
            }
            for run_id in range(16)
        ],
        "placeholder_rules": [
            {"field_name": name, "placeholder": text} for name, text in rules
        ],
        "pin_arrivals": [
            {
                "seq": record["seq"],
                "arrived_ts": rng.choice(
                    [None, *map(rows.at, _ARRIVAL_OFFSETS_SECONDS)]
                ),
            }
            for record in [{"seq": -99}, *rng.choices(records, k=400)]
        ],
        "takedown_requests": [
            rows.make_takedown(*pair) for pair in enumerate(_TAKEDOWN_IDS)
        ],
    }


def _write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    """Write a small dataset with many ties, duplicates, nulls, near matches and bad payloads."""
    return _write(output_dir, _generate_edge_case_tables(_RandomDataGenerator(seed)))


def write_empty_dataset(output_dir: Path) -> str:
    """Write every table with its schema and no rows."""
    return _write(output_dir, {})
