"""Generate a small export of edge-case rows. All data is synthetic, including the corrupted lines, names and SQL.

Values are drawn from small pools, so ties, duplicates, nulls and empty groups are common.
"""

import hashlib
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import at, jan
from tillhouse.feeds import FEEDS, PRODUCT, TRANSACTION, Feed
from tillhouse.queries.ingestion import STOCK
from tillhouse.sources.export import SCHEMAS

MICROSECOND = timedelta(microseconds=1)

# The last two labels sort in opposite orders by code point and by UTF-16 code unit.
LABELS = ["a", "a", "A", "a ", "", 'x, "y"', "4K. TV", "\uff5e", "\U0001f600"]
VALUE_POOLS = {
    "status": ["completed"] * 7 + ["refunded", "cancelled", "pending", "Completed"],
    "channel": ["web"] * 3
    + ["mobile_app", "in_store", "web ", "", "\uff5e", "\U0001f600"],
    "tier": ["gold", "gold", "platinum", "Gold", ""],
    "quantity": [1, 2, 0, -1, 10**15],
    "discount_pct": [Decimal("0"), Decimal("0.5"), Decimal("0.125"), Decimal("9.9999")],
    "string": LABELS,
    "bigint": [1, 2, 3, 4, 5, -(2**63)],
    "decimal": [
        Decimal(text)
        for text in ("10", "10", "0", "-10", "0.05", "-0.01", "2.50", "9999999.99")
    ],
    "date": [jan(1), jan(2)],
    "boolean": [True, False],
}
FILE_NAMES = [
    "a",
    "a",
    "a",
    "b",
    "z 2026-02-30",
    "x+y %20",
    "_late",
    ".dot",
    "k=v",
    "[1]{2}*",
    "10:30",
    "\u00e9#?",
]
BAD_FIELDS = [
    '"open',
    '"a"b',
    "1,2",
    "1.",
    ".5",
    "1e3",
    "2026-02-30",
    "2026-01-01 24:00:00",
    '" 1"',
    "9" * 20,
    "\t1",
]
SQL_FRAGMENTS = [
    "select 1",
    "WITH",
    "-- note",
    " \t--;",
    ";",
    " ",
    "\r",
    "\n",
    "\r\n",
    "drop",
    "\u017felect",
    "\x0b",
]
QUESTION_FRAGMENTS = (
    'and|revenue|ORDERS|refunds|daily|top 2 channels|web|last week|"|why|?'.split("|")
)
TERMS = [
    "revenue",
    " Orders",
    "total_margin",
    "transaction_count",
    "day",
    "HOUR ",
    "state",
    "sales channel",
    "",
    "x",
]


class EdgeCaseExportGenerator:
    """Generate rows for every export table from a single seed."""

    def __init__(self, seed: int):
        self._chance = random.Random(seed)
        self._pick = self._chance.choice
        self._serial = 0
        self.tables = {f"bronze_{feed.name}": self._bronze(feed) for feed in FEEDS}
        versions = self._landing_versions()
        self.tables |= {
            "landing_lines": [
                (*version, 7 + 15_000 * index, line)
                for version, lines in versions.items()
                for index, line in enumerate(lines)
            ],
            "landing_notices": self._notices(list(versions)),
            "stored_summaries": [
                (jan(day), self._summary(), at(day).replace(tzinfo=UTC))
                for day in range(1, 31, 2)
            ],
            "metric_requests": [(index, *self._request(), None) for index in range(60)],
            "chat_statements": [
                (index, at(1), self._maybe("".join(self._some(SQL_FRAGMENTS))))
                for index in range(200)
            ],
        }
        for rows in self.tables.values():
            self._chance.shuffle(rows)
        self.tables["folder_arrivals"] = self._arrivals(list(versions))
        self.tables["chat_questions"] = [
            (
                index,
                index % 7,
                at(self._pick([1, 12])),
                self._maybe(" ".join(self._some(QUESTION_FRAGMENTS, 4))),
            )
            for index in range(120)
        ]

    def write(self, output_dir: Path, empty: bool = False) -> str:
        """Write the tables as Parquet files. If ``empty`` is true, write only their schemas."""
        schemas = {f"bronze_{feed.name}": feed.bronze_schema for feed in FEEDS}
        schemas |= {name: StructType.fromDDL(ddl) for name, ddl in SCHEMAS.items()}
        for name, schema in schemas.items():
            records = (
                []
                if empty
                else [
                    dict(zip(schema.names, row, strict=True))
                    for row in self.tables[name]
                ]
            )
            pq.write_table(
                pa.Table.from_pylist(records, to_arrow_schema(schema)),
                output_dir / f"{name}.parquet",
            )
        return str(output_dir)

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _maybe(self, value):
        return None if self._happens(0.12) else value

    def _some(self, pool: list, max_count: int = 5) -> list:
        return self._chance.choices(pool, k=self._chance.randint(0, max_count))

    def _record(self, feed: Feed, day: int, unique_ids: bool = False) -> list:
        self._serial += 1
        overrides = {
            "transaction_id": f"t{self._chance.randrange(120)}",
            "event_ts": at(day, self._pick([0, 9, 21, 23]))
            - timedelta(days=self._pick([0, 0, 0, 1, 5, -1])),
        }
        values = [
            self._maybe(
                overrides.get(name)
                or self._pick(
                    VALUE_POOLS.get(name) or VALUE_POOLS[dtype.partition("(")[0]]
                )
            )
            for name, dtype in feed.columns
        ]
        if unique_ids:
            values[0] = f"u{self._serial}" if feed is TRANSACTION else self._serial % 7
        return values

    def _bronze(self, feed: Feed) -> list:
        rows, records, seen_loads = [], [], set()
        for day in sorted(
            self._chance.choices([2, 3, 5, 6, 10, 19, 20, 24, 25, 30], k=24)
        ):
            folder = self._pick([jan(day)] * 8 + ["manual", "2026-13-01"])
            path = (
                f"prod/ecommerce/{feed.name}/{folder}/{self._pick(FILE_NAMES[:5])}.csv"
            )
            loaded_at = (
                at(day, 20)
                + timedelta(days=self._pick([0, 1, 1, 15]))
                + self._pick([0, 0, 1]) * MICROSECOND
            )
            if (path, loaded_at) in seen_loads:
                continue
            seen_loads.add((path, loaded_at))
            records = [record for record in records if self._happens(0.5)]
            records += [
                self._record(feed, day)
                for _ in range(self._pick([1, 3] if feed.is_snapshot else [1, 8, 20]))
            ]
            for row_number, record in enumerate(records, 1):
                modified_at = loaded_at - timedelta(
                    seconds=self._pick([-0.5, 120, 120.5, 121, 4000])
                )
                rows += [
                    (
                        *record,
                        path,
                        row_number,
                        self._pick("cd"),
                        modified_at,
                        loaded_at.replace(tzinfo=UTC),
                    )
                ]
                rows += rows[-1:] * self._happens(0.1)
        return rows

    def _landing_versions(self) -> dict[tuple[str, datetime], list[str]]:
        versions = {
            ("tidy/ecommerce/product_old/2026-01-01/a.csv", at(2)): ["header", "1"]
        }
        for env in ("tidy", "messy shop", "_x"):
            for feed in (
                *FEEDS,
                TRANSACTION,
                STOCK,
                PRODUCT.with_column("colour", "string"),
            ):
                for day in self._chance.sample([1, 2, 4, 5, 7, 8], 2):
                    folder = self._pick(
                        [jan(day)] * 6 + ["manual", f"{jan(day)}/_deep"]
                    )
                    stem = (
                        f"{env}/ecommerce/{feed.name}/{folder}/{self._pick(FILE_NAMES)}"
                    )
                    suffix = self._pick([".csv"] * 12 + [".CSV", ".csv.gz"])
                    lines = None
                    for delay_days in self._chance.sample(
                        [1, 3, 16], self._pick([1, 1, 2, 3])
                    ):
                        modified_at = at(day + delay_days) + 123 * MICROSECOND
                        if not lines or self._happens(0.7):
                            lines = self._file(feed, day, is_tidy=env == "tidy")
                        versions[stem + suffix, modified_at] = lines
                        if self._happens(0.8):
                            versions[f"{stem}.ctrl", modified_at] = self._manifest(
                                lines
                            )
        return versions

    def _file(self, feed: Feed, day: int, is_tidy: bool) -> list[str]:
        row_count = self._pick([0, 1, 3, 6, 6])
        line_ending = self._pick(["", "", "\r"])
        records = [
            [self._field(value) for value in self._record(feed, day, is_tidy)]
            for _ in range(row_count)
        ]
        if records and not is_tidy and self._happens(0.3 if day > 4 else 0.05):
            self._pick(records)[self._chance.randrange(len(feed.columns))] = self._pick(
                BAD_FIELDS
            )
        lines = [",".join(record) + line_ending for record in records]
        for blank_line in self._some(["", "  ", " \r"], 2):
            lines.insert(self._chance.randint(0, len(lines)), blank_line)
        return [self._pick(["id,name", "", '"', "\ufeffid,name"]), *lines]

    def _field(self, value) -> str:
        text = self._pick(["", "NULL", "null", "N/A"]) if value is None else str(value)
        if isinstance(value, Decimal) and abs(value) < 9 and "." in text:
            text += self._pick(["", "", "5", "49999"])
        if value == "a":
            text = self._pick([text, 'a"b', "a\\", "a\rb"])
        if "," in text or self._happens(0.05):
            text = '"' + text.replace('"', '""') + '"'
        return f" {text}  " if self._happens(0.05) else text

    def _manifest(self, lines: list[str]) -> list[str]:
        md5 = hashlib.md5("".join(f"{line}\n" for line in lines).encode()).hexdigest()
        row_count = sum(bool(line.strip()) for line in lines[1:])
        record = f"a.csv,{self._pick([row_count] * 5 + [99, '', 'x'])},{self._pick([md5, md5, md5.upper(), '0', ''])},,,"
        return ["header", *[record] * self._pick([1] * 8 + [0, 2])]

    def _notices(self, versions: list[tuple[str, datetime]]) -> list:
        dedup_window = timedelta(days=14)
        delays = [
            timedelta(0),
            timedelta(0),
            timedelta(hours=2),
            dedup_window - MICROSECOND,
            dedup_window,
            3 * dedup_window,
        ]
        missing_versions = [
            (path, modified_at + MICROSECOND)
            for path, modified_at in self._chance.sample(versions, 10)
        ]
        return [
            (1, *version, version[1] + delay)
            for version in versions + missing_versions
            for delay in self._some(delays, 3)
        ]

    def _arrivals(self, versions: list[tuple[str, datetime]]) -> list:
        arrival_times = [at(5), at(5, 9), at(19, 9), at(25)]
        return [
            (
                index,
                self._pick(arrival_times),
                path.replace("a.csv", self._pick(["a.csv", "_copy.csv"])),
                path,
                modified_at,
            )
            for index, (path, modified_at) in enumerate(
                [*versions, *versions[::3], (versions[1][0], at(31))]
            )
        ]

    def _summary(self) -> str | None:
        numbers = [
            "10",
            "010.000",
            "-10.00",
            "0",
            "0.0",
            "1",
            "2",
            "100%",
            "9,999,999.99",
            "1,23",
            "2.5.0",
            "7" * 50,
        ]
        return self._maybe(" and ".join(self._some(numbers, 8)))

    def _request(self) -> tuple:
        dimensions = [None] * 3 + TERMS[3:]
        filter_value = self._maybe(
            self._pick(["web", "9", "a", "2026-01-05", "", "' OR ''='"])
        )
        return (
            self._maybe(self._pick(TERMS[:5])),
            self._pick(dimensions),
            self._pick(dimensions),
            filter_value,
        )
