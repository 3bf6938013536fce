"""Generate a small synthetic dataset of edge cases. Much of the data is deliberately corrupted.

Values are sampled from short lists, so codes, names and months collide in every way the queries distinguish.
About half of the files and loads pass validation.
"""

import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.builders import (
    LOAD_TIMESTAMP,
    to_csv_text,
    file_name,
    label,
    month,
    format_period,
)
from wardledger.schema import FILE_HEADERS, MEASURES, OPEN_END_DATE
from wardledger.sources.tables import TABLE_SCHEMAS

CODES = [
    *(f"R{number}" for number in range(24)),
    " R1",
    "R2\t",
    "007",
    "7",
    "",
    "É1",
    "𝒳1",
]
NAMES = [
    "Ash",
    "ASH ",
    " Ash",
    "Ashe",
    "Asche",
    "Elm",
    "Élm",
    "Elm\u00a0",
    '"Fir", East',
    "Oak  Row",
    "Oak Row",
    "",
]
PARENTS = ["North", "NORTH ", "\tNorth", "South", "Isles, West", "", None]
VALID_COUNTS = ["0", "0", "7", "12", "007", "350"]
MEASURE_VALUES = [
    *VALID_COUNTS,
    "999999999",
    "1000000000",
    "",
    " 5",
    "5 ",
    "+5",
    "-5",
    "1,2",
    "1.0",
    "\u0663",
    None,
]
MONTH_LABELS = [
    *map(label, range(1, 10)),
    "2025-13",
    "2025-1",
    "2025-03 ",
    "1899-12",
    "",
    None,
]
MONTHS = [1, 2, 3, 4, 6, 7, 8, 9, 12, 13, 14, 15, 16]
OVERLONG_TEXT = "é" * 256


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.identities = {code: self.identity() for code in CODES}

    def identity(self) -> dict:
        name = self.choice([self.choice(NAMES), f"Site {self.randrange(60)}"])
        parent = (
            self.choice(PARENTS)
            if self.random() < 0.8
            else f"Board {self.randrange(20)}"
        )
        return {"org_name": name, "parent_org": parent}

    def spelling(self, code: str) -> str:
        return self.choice([code] * 10 + [code.lower(), code + " "])

    def measures(self) -> dict:
        values = VALID_COUNTS if self.random() < 0.3 else MEASURE_VALUES
        return {name: self.choice(values) for name in MEASURES}

    def providers(self, month_no: int) -> list[dict]:
        """Generate valid provider rows for a month, giving some providers a new or copied name and parent."""
        for code in self.sample(CODES, 6):
            self.identities[code] = self.choice(
                [self.identity(), self.identities[self.choice(CODES)]]
            )
        return [
            {
                "period": format_period(month_no),
                "report_month": label(month_no),
                "org_code": self.spelling(code),
            }
            | self.identities[code]
            | self.measures()
            for code in self.sample(CODES, 20)
        ]

    def spoiled(self, rows: list[dict]) -> list[dict]:
        """Return the rows in random order, sometimes adding a few duplicate or corrupted rows."""
        faults = [
            {},
            {"org_name": "Other"},
            {"org_code": None},
            {"org_code": "NEW", "org_name": None},
            {"org_code": "NEW", "parent_org": OVERLONG_TEXT},
            {"org_code": "NEW", "att_other": OVERLONG_TEXT[:51]},
            {
                "org_code": "NEW",
                "period": self.choice([None, "X-JAN-2025", format_period(5), " total"]),
            },
            {"org_code": "NEW", "report_month": self.choice(MONTH_LABELS)},
        ]
        rows = rows + [
            self.choice(rows) | fault
            for fault in self.sample(faults, self.choice([0, 0, 0, 1, 1, 4]))
        ]
        return self.sample(rows, len(rows))

    def file_rows(self, providers: list[dict]) -> list[dict]:
        totals = {
            "period": self.choice(["TOTAL", "\tTotal\u00a0"]),
            "org_code": self.choice(["ALL", None, "R1"]),
        }
        return self.spoiled([*providers, totals | self.measures()])

    def monthly_returns(self) -> Iterator[dict]:
        for name, month_no in [
            *((file_name(month_no), month_no) for month_no in MONTHS),
            ("2025-03 (1).csv", 3),
        ]:
            yield from (
                row | {"file_name": name}
                for row in self.file_rows(self.providers(month_no))
            )
        yield {"file_name": file_name(10), "period": "TOTAL"}

    def lines(
        self, name: str, headers: list[tuple[str, str]], rows: list[dict]
    ) -> Iterator[dict]:
        records = [
            [header for _, header in headers],
            *([row.get(column) for column, _ in headers] for row in rows),
        ]
        header, *lines = to_csv_text(records).removesuffix("\n").split("\n")
        malformed_lines = self.choice(
            [[]] * 8
            + [[",,,"], [" "], [header], ["," * 30], ['x,"never closed, at all']]
        )
        lines = [
            *self.choice([[], [""]]),
            self.choice(["", "\ufeff"]) + header,
            *lines,
            "",
            *malformed_lines,
        ]
        return ({"file_name": name, "line": line} for line in lines)

    def inbox_lines(self) -> Iterator[dict]:
        for month_no in MONTHS:
            headers = self.choice(
                [
                    list(FILE_HEADERS.items()),
                    self.sample(list(FILE_HEADERS.items()), 21),
                ]
            )
            headers += self.choice(
                [[]] * 8 + [[("org_name", "Notes")], [("org_name", "Org Code")]]
            )
            valid_rows = [
                row
                for row in self.providers(month_no)
                if row["org_code"] and row["org_name"]
            ]
            yield from self.lines(
                file_name(month_no), headers, self.file_rows(valid_rows)
            )
        yield from self.lines("a+b 100%.csv", list(FILE_HEADERS.items()), [])
        yield {"file_name": file_name(5), "line": ""}
        yield {"file_name": "notes.txt", "line": "Period"}

    def archive_lines(self) -> Iterator[dict]:
        header_variants = {
            "org_code": ["Org Code", " ORG_CODE ", "Org.Code", "orgcode", "Code"],
            "org_name": ["Org name", "org-name", "ORG  NAME", "Title"],
            "parent_org": ["Parent Org", "Parent (Org) Name", "parent_org", "Region"],
            "period": ["Period", "Period", "org/code"],
        }
        for month_no in MONTHS:
            headers = self.sample(
                [
                    (column, self.choice(names))
                    for column, names in header_variants.items()
                ],
                4,
            )
            rows = [] if month_no == 7 else self.file_rows(self.providers(month_no))
            yield from self.lines(file_name(month_no), headers, rows)

    def folder_files(self) -> Iterator[dict]:
        for folder in ("monthly", "inbox"):
            for index, name in enumerate(
                [*map(file_name, MONTHS[:-2]), "2025-03 (1).csv", "2025-05.CSV", ".csv"]
            ):
                delivered_at = LOAD_TIMESTAMP + timedelta(
                    days=index + self.choice([0, 0, 1, 4])
                )
                yield {
                    "file_path": f"{folder}/{name}",
                    "folder": folder,
                    "file_name": name,
                    "delivered_at": delivered_at,
                }

    def staged_month(self) -> list[dict]:
        return self.providers(0)

    def staged_batches(self) -> Iterator[dict]:
        for index, month_no in enumerate([1, 2, 2, 2, 3, 6, 4, 6, 7, 7, 8, 12]):
            yield from (
                row | {"batch_id": 3 * index}
                for row in self.spoiled(self.providers(month_no))
            )

    def dim_provider(self) -> Iterator[dict]:
        for code in CODES[4:]:
            for is_current in [False] * self.randrange(4) + [True] * (
                self.random() < 0.7
            ):
                start_month = self.randrange(-8, 0)
                is_open_ended = is_current != (self.random() < 0.1)
                yield self.choice([self.identity(), self.identities[code]]) | {
                    "org_code": self.spelling(code),
                    "valid_from": month(start_month),
                    "valid_to": (
                        OPEN_END_DATE
                        if is_open_ended
                        else month(start_month + self.randrange(-1, 4))
                    ),
                    "is_current": is_current,
                    "reason_status": self.choice(
                        ["New provider", "Attribute change", "Reappeared"]
                    ),
                    "load_timestamp": LOAD_TIMESTAMP,
                    "last_seen_month": month(self.randrange(-4, 3)).replace(
                        day=self.choice([1, 1, 1, 28])
                    ),
                }

    def dim_date(self) -> Iterator[dict]:
        for day in map(month, [-8, -7, -5, -4, -3, -1]):
            values = day, day.year * 12 + day.month, day.year, day.month, f"{day:%B}"
            yield dict(zip(TABLE_SCHEMAS["dim_date"].names, values, strict=True))

    def provider_import(self) -> Iterator[dict]:
        for row in self.dim_provider():
            row["provider_key"] = self.randrange(150)
            fault = self.choice(
                [
                    {},
                    {},
                    {self.choice(list(row)): None},
                    {"org_name": OVERLONG_TEXT},
                    {"org_code": "R1"},
                ]
            )
            yield from [row | fault] * self.choice([1, 1, 1, 2])

    def revised_returns(self) -> Iterator[dict]:
        for revision_id in range(200):
            revised_at = self.choice(
                [
                    None,
                    datetime(2025, 3, 31, 23, 59),
                    datetime(2025, 4, 1),
                    datetime(2026, 1, 5),
                ]
            )
            row = {
                "revision_id": revision_id,
                "revised_at": revised_at,
                "report_month": self.choice(MONTH_LABELS),
            }
            row["org_code"] = self.choice(
                [None, "NEW", *map(self.spelling, CODES[2:10])]
            )
            yield from [row | self.identity() | self.measures()] * self.choice(
                [1, 1, 3]
            )

    def recode_reviews(self) -> Iterator[dict]:
        for _ in range(80):
            row = {
                "change_month": month(self.randrange(-9, 4)),
                "same_provider": self.choice([True, False, None]),
            }
            for prefix in ("old", "new"):
                row[f"{prefix}_name"] = self.choice([*NAMES, None])
                row[f"{prefix}_parent"] = self.choice(PARENTS)
                row[f"{prefix}_attendances"] = self.choice([None, -3, 0, 10, 11, 2**62])
            yield row


def _write(output_dir: Path, name: str, records: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name])),
        output_dir / f"{name}.parquet",
    )


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write every input table with sparse IDs and rows in random order."""
    generator = _EdgeCaseGenerator(seed)
    for name, schema in TABLE_SCHEMAS.items():
        records = list(getattr(generator, name)())
        first_column = schema.names[0]
        records = [
            {first_column: 5000 * index} | record
            for index, record in enumerate(records, 1)
        ]
        _write(output_dir, name, generator.sample(records, len(records)))
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for name in TABLE_SCHEMAS:
        _write(output_dir, name, [])
    return str(output_dir)
