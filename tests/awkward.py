"""Generate small synthetic service tables covering the edge cases their schemas allow.

The data includes ties, duplicates, nulls, extreme numbers and keys that are invalid file paths. It is skewed:
one job, one upload and one folder each hold about a third of their table. Output is deterministic for a given seed.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from parqline.sources.tables import SCHEMAS
from tests.support import make_arrow_table

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
NAN, INFINITY = float("nan"), float("inf")

FILE_NAMES = [
    "a.parquet",
    "a.parquet.parquet",
    ".parquet",
    "a.PARQUET",
    "xparquet",
    "",
    "_hidden.parquet",
    "a[1] {b}*.parquet",
    "06:30 100%.parquet",
    "line\nfeed.parquet",
    "a.parquet\n",
    "../../escape.parquet",
    "back\\slash '$1' ${x}.parquet",
    "e\N{COMBINING ACUTE ACCENT}té 🚕.parquet",
    "é" * 200 + ".parquet",
    "nul\x00\x1f.parquet",
]
JOB_IDS = [f"job-{number}" for number in range(40)]
STATUSES = [
    "PENDING",
    "RUNNING",
    "RUNNING",
    "RUNNING",
    "COMPLETED",
    "COMPLETED",
    "FAILED",
    "FAILED",
    "failed",
    "",
]
INPUT_KEYS = [f"uploads/{index}/{name}" for index, name in enumerate(FILE_NAMES)] + [
    "uploads/0",
    "bare.parquet",
    "/a//b.parquet",
]
FOLDERS = [f"output/{job_id}/output.json" for job_id in JOB_IDS[:5]] + [
    "output/job-0",
    "out*[x]_%",
    " ",
    "trailing/",
    "../up",
]
PART_NAMES = [
    "part-0",
    "part-1",
    "part-10",
    "Part-2",
    "\N{HALFWIDTH WHITE CIRCLE}",
    "🚕",
    "deep/er/part",
    "_work/part",
    "_SUCCESS",
    ".crc",
    "",
    "a:b.gz",
    "é" * 200,
]
MESSAGES = [
    "",
    " : ",
    "Step 12 of 3: why",
    "Job job-1 not found",
    " padded \n\tat frame",
    "Ünï ٣ 7",
    'quote " \\u001F \x0b\x7f',
]
TEXTS = [
    "",
    "n ",
    "Y",
    "line\nfeed\r",
    'quote " \\ \x00\x1f',
    "e\N{COMBINING ACUTE ACCENT} 🚕 \N{LINE SEPARATOR}",
    '{"json": 1}',
    "NaN",
]
DOUBLES = [
    0.0,
    -0.0,
    0.1,
    -12.25,
    1e7,
    1e-4,
    5e-324,
    1.7976931348623157e308,
    NAN,
    INFINITY,
    -INFINITY,
]
NAIVE_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(1500, 1, 1),
    datetime(9999, 1, 1, 0, 0, 0, 1),
]
LINES = [
    '{"vendor_code":1}',
    '\N{ZERO WIDTH NO-BREAK SPACE}{"a":1}',
    "",
    "  ",
    "cr\rinside",
    "lf\ninside",
    '{"cut":',
    "🚕" * 9000,
]
DAYS = [
    datetime(2025, 2, 28, 23, tzinfo=UTC),
    datetime(2025, 3, 9, 4, tzinfo=UTC),
    datetime(2025, 3, 31, 22, tzinfo=UTC),
]


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, folder: Path) -> str:
        for name in SCHEMAS:
            rows = getattr(self, name)()
            self.random.shuffle(rows)
            pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
        pq.write_table(
            make_arrow_table("meter_messages", self.meter_messages()),
            folder / "lineitem.parquet",
        )
        return str(folder)

    def pick(self, values: list, non_null_rate: float = 1.0) -> object:
        return (
            self.random.choice(values) if self.random.random() < non_null_rate else None
        )

    def moment(self) -> datetime:
        return self.pick(DAYS) + timedelta(
            minutes=self.pick([0, 1, 30, 59, 60, 61, 120]),
            microseconds=self.pick([0, 0, 0, 1, 999999]),
        )

    def skewed(self, values: list) -> object:
        return values[0] if self.random.random() < 1 / 3 else self.pick(values)

    def with_copies(self, rows: list) -> list:
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def asked_job(self) -> str | None:
        return self.skewed([*JOB_IDS, None, None, "JOB-1", " job-1", "unknown", ""])

    def job_events(self) -> list:
        rows = [
            {
                "job_id": self.skewed(JOB_IDS),
                "seq": seq * self.pick([1, 1, 10**12]),
                "event_at": self.moment(),
                "status": self.pick(STATUSES),
                "file_name": self.pick(FILE_NAMES, 0.3),
                "created_at": self.pick([self.moment()], 0.3),
                "updated_at": self.pick([self.moment()], 0.5),
                "input_key": self.pick([*INPUT_KEYS, "uploads/gone", "uploads"], 0.4),
                "file_size": self.pick([0, -131072, 131072, 5, 2752512, LARGEST], 0.3),
                "run_id": self.pick([f"run-{seq}", ""], 0.4),
                "output_key": self.pick([*FOLDERS, "", "output/gone"], 0.4),
                "error_message": self.pick(MESSAGES, 0.5),
                "record_count": self.pick([0, 0, 3, 20, LARGEST], 0.3),
            }
            for seq in range(-50, 250)
        ]
        return self.with_copies(rows)

    def job_items(self) -> list:
        timestamps = [
            "2025-03-09T02:30:00",
            "2025-01-02T03:04:05.1Z",
            "2025-02-30T00:00:00Z",
            "2025-01-02 03:04:05",
            "2025-01-02T24:00:00",
        ]
        numbers = ["0", "-7", "1.5", "+1", " 1", str(LARGEST), str(LARGEST + 1), 12]
        items = [
            json.dumps(
                {
                    "fileName": self.pick(
                        [
                            {"S": self.pick(FILE_NAMES)},
                            {"N": "1"},
                            {"S": 1},
                            "bare",
                            None,
                        ]
                    ),
                    "status": {"S": self.pick(STATUSES)},
                    "createdAt": {"S": self.pick(timestamps)},
                    "fileSize": {"N": self.pick(numbers)},
                    "RecordCount": {"N": "1"},
                },
                ensure_ascii=self.pick([True, False]),
            )
            for _ in range(30)
        ]
        return [
            (f"job-{25 + index}", item)
            for index, item in enumerate(
                ["", "[]", "null", "{} {}", '{"status":{"S":"RUN', "{}", *items]
            )
        ]

    def upload_requests(self) -> list:
        return self.with_copies(
            [
                (
                    request_id,
                    self.moment(),
                    self.pick(FILE_NAMES, 0.9),
                    self.pick([0, -1, 7], 0.8),
                )
                for request_id in range(60)
            ]
        )

    def start_requests(self) -> list:
        return self.with_copies(
            [
                (
                    request_id,
                    self.moment(),
                    self.asked_job(),
                    self.pick([f"start-{request_id}"], 0.6),
                )
                for request_id in range(150)
            ]
        )

    def read_requests(self) -> list:
        routes = ["job", "job", "output", "output", "list", "JOB"]
        flags = ["true", "true", "TRUE", ""]
        return self.with_copies(
            [
                (
                    request_id,
                    self.moment(),
                    self.pick(routes),
                    self.asked_job(),
                    self.pick(flags, 0.7),
                )
                for request_id in range(600)
            ]
        )

    def input_objects(self) -> list:
        magic_values = ["PAR1"] * 6 + ["par1", None]
        return [
            (
                key,
                self.pick([0, -1, 5, 5, LARGEST]),
                self.moment(),
                self.pick(["a", "a", "A", ""], 0.9),
                self.pick(magic_values),
            )
            for key in INPUT_KEYS
        ]

    def trip_records(self) -> list:
        values_by_type = {
            "int": [0, -1, 2**31 - 1],
            "bigint": [1, SMALLEST, LARGEST],
            "double": DOUBLES,
            "string": TEXTS,
            "timestamp_ntz": NAIVE_TIMESTAMPS,
        }
        data_types = [
            column.split()[1] for column in SCHEMAS["trip_records"].split(", ")[2:]
        ]
        payloads = [
            tuple(self.pick(values_by_type[data_type], 0.8) for data_type in data_types)
            for _ in range(300)
        ]
        payloads += self.random.choices(payloads, k=9) + [(None,) * len(data_types)] * 5
        return [
            (self.skewed([*INPUT_KEYS[:-4], ""]), 3 * index // 2 - 100, *payload)
            for index, payload in enumerate(payloads)
        ]

    def meter_messages(self) -> list:
        values_by_column = {
            "device_id": [SMALLEST, LARGEST],
            "pulse_count": [0, -1, SMALLEST, LARGEST],
            "is_hired": [True, False],
            "voltage": [0.1, -0.0, 3.4e38, NAN, -INFINITY],
            "odometer": DOUBLES,
            "balance": [
                Decimal(0),
                Decimal("-0.0000000001"),
                Decimal("9" * 28 + "." + "9" * 10),
            ],
            "note": TEXTS,
            "raw_frame": [b"", b"\x00\xff", bytes(range(256))],
            "service_day": [date(1, 1, 1), date(1582, 10, 10), date(2025, 3, 9)],
            "sent_at": [
                timestamp.replace(tzinfo=UTC) for timestamp in NAIVE_TIMESTAMPS
            ],
            "device_clock": NAIVE_TIMESTAMPS,
            "gps": [{"lat": None, "lon": None}, {"lat": NAN, "lon": -0.0}],
            "speeds": [[], [None], [LARGEST, None, 1]],
            "stops": [
                [],
                [
                    None,
                    {"place": None, "wait_seconds": None},
                    {"place": "", "wait_seconds": 1},
                ],
            ],
            "tags": [
                [],
                [
                    ("k", None),
                    ("K", ""),
                    ("", "\n"),
                    ("🚕", "a"),
                    ("\N{HALFWIDTH WHITE CIRCLE}", "b"),
                ],
            ],
            "faults": [[], [(10, "a"), (-1, None), (2, "")]],
        }
        return [
            {
                "input_key": self.pick(INPUT_KEYS[-5:-1]),
                "row_no": index,
                **{
                    name: self.pick(values, 0.8)
                    for name, values in values_by_column.items()
                },
            }
            for index in range(80)
        ]

    def object_keys(self) -> list:
        orphan_keys = [
            "no-folder",
            "",
            FOLDERS[0],
            f"{FOLDERS[0]}.bak/part-0",
            "/rooted",
        ]
        part_keys = [
            f"{folder}/{name}"
            for folder in FOLDERS[1:]
            for name in self.random.sample(PART_NAMES, 4)
        ]
        return (
            orphan_keys
            + part_keys
            + [f"{FOLDERS[0]}/{name}" for name in [*PART_NAMES, *map(str, range(10))]]
        )

    def output_objects(self) -> list:
        return [
            (key, self.pick([0, -1, 5, 9, 9, LARGEST]), self.moment())
            for key in self.object_keys()
        ]

    def output_text(self) -> list:
        return [
            (key, 5 * index - 7, self.pick(LINES))
            for key in self.object_keys()
            for index in range(self.pick([1, 3, 9, 10, 11]))
        ]


def write_empty_tables(folder: Path) -> str:
    for name in SCHEMAS:
        pq.write_table(make_arrow_table(name, []), folder / f"{name}.parquet")
    pq.write_table(make_arrow_table("id bigint", []), folder / "lineitem.parquet")
    return str(folder)
