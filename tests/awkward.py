"""Seeded generator of edge-case tables. All data, including the malformed text, is synthetic.

The keys are skewed: a third of the rows share one person, one record id and one offence.
"""

import random
from datetime import date, timedelta

from cohortflow.schemas import COMMITMENT_COLUMNS, header_name
from tests.support import FEED_START

# The last two values sort differently by code point than by UTF-16 code unit.
OFFENCE_NAMES = [
    "THEFT",
    "theft",
    " THEFT",
    "THEFT ",
    "TH  EFT",
    "OTHER",
    "A|B",
    "A",
    'SAID "NO", LEFT',
    "BRINE SMUGGLING 3RD",
    "BACK\\SLASH",
    "ÉTAIN",
    "NO CRIME RECORD AVAIL",
    "",
    None,
    "ｚ",
    "😀",
]
GRADES = ["A1", "A2", "B", "B", "C", "D", "D", "E", "U", "B|C", "d", "D ", "", None]
INVALID_DATES = [
    "",
    None,
    " ",
    "NONE",
    "LIFE",
    "none",
    "2/30/2010",
    "2/29/2100",
    "13/1/2010",
    "0/1/2010",
    "1/1/10",
    "1/1/2010 ",
    " 1/1/2010",
    "1/1/2010\n",
    "2010-1-1",
    "2010-01-01T00",
    "1/1/0000",
    "0000-01-01",
    "001/1/2010",
    "١/١/٢٠١٠",
    "20100101",
]
EXTREME_DATES = ["1/1/0001", "1582-10-10", "9999-12-31", "2/22/2222", "2/29/2000"]
BOUNDARY_DATES = [
    date(1999, 12, 31),
    date(2000, 1, 1),
    date(2009, 12, 31),
    date(2010, 1, 1),
    date(2016, 1, 1),
    date(2016, 2, 29),
    date(2017, 12, 31),
    date(2020, 12, 31),
    date(2021, 2, 27),
    date(2021, 2, 28),
    date(2021, 3, 1),
]
SENTENCE_TERMS = [
    "1Y 0M 0D",
    "0Y 12M 0D",
    "1Y 6M 0D",
    "3Y 6M 15D",
    "0Y 0M 0D",
    "999Y 999M 999D",
    "100Y 0M 0D",
    "1000Y 0M 0D",
    "1y 0m 0d",
    "1Y 0M 0D ",
    "LIFE",
    "",
    None,
]
STATUSES = [
    "IN CUSTODY",
    "IN CUSTODY",
    "RELEASED",
    "DISCHARGED",
    "In Custody",
    "",
    None,
]
MINIMUMS = {
    "THEFT|D": 1.0,
    "THEFT|B": 1.5,
    "THEFT|E": 0.0,
    "theft|D": 0.3,
    "A|B|C": 100.0,
    "😀|B": 2.0,
    "OTHER|D": 0.0,
    "ÉTAIN|C": -1.0,
    "NEVER SEEN|E": 3.0,
    "|": 0.04,
    "A|D": 1e300,
    "": 1.0,
}


class RowGenerator:
    """Generates rows for each table from a single seeded RNG."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def _often(self, default: object, probability: float, alternatives: list) -> object:
        return (
            default if self.random.random() < probability else self.pick(alternatives)
        )

    def _written(
        self, day: date, edge_cases: list = INVALID_DATES + EXTREME_DATES
    ) -> str | None:
        date_strings = [
            f"{day.month}/{day.day}/{day.year}",
            f"{day:%m/%d/%Y}",
            str(day),
        ]
        return self._often(self.pick(date_strings), 0.88, edge_cases)

    def _later(self, start_date: date) -> str | None:
        offset_days = self._often(
            self.random.randrange(4000), 0.7, [-1, 0, 1, 365, 366, 10950, 10951]
        )
        return self._written(
            self._often(start_date + timedelta(offset_days), 0.9, BOUNDARY_DATES)
        )

    def record(self) -> dict:
        original_date = date(1998, 1, 1) + timedelta(self.random.randrange(8800))
        original_date = self._often(original_date, 0.85, BOUNDARY_DATES)
        current_date = original_date + timedelta(self._often(0, 0.85, [-3, 1, 700]))
        row = {name: self._later(original_date) for name in COMMITMENT_COLUMNS}
        for slot in (1, 2, 3, 4):
            row[f"crime{slot}"] = self._often("THEFT", 0.33, OFFENCE_NAMES)
            row[f"class{slot}"] = self._often("D" if slot == 1 else "", 0.5, GRADES)
        return row | {
            "record_id": self._often(
                "hot", 0.33, [f"r{self.random.randrange(900)}", "R1", "r1 "]
            ),
            "source_year": self._often(original_date.year, 0.7, [2018]),
            "custody_status": self.pick(STATUSES),
            "date_received_original": self._written(original_date, INVALID_DATES),
            "date_received_current": self._written(current_date, INVALID_DATES),
            "latest_release_date": self._often(
                self._later(original_date), 0.7, ["", None]
            ),
            "conditional_release_date": self._often(
                self._later(original_date), 0.6, ["NONE", "LIFE"]
            ),
            "min_sentence": self.pick(SENTENCE_TERMS),
            "max_sentence": self.pick(SENTENCE_TERMS),
            "dob": self._written(
                self.pick([date(1981, 2, 28), date(1980, 2, 29), *BOUNDARY_DATES])
            ),
            "person_id": self._often(
                self.random.randrange(-50, 200), 0.55, [7, 7, 7, None]
            ),
            "full_name": self._often(
                f"DOE, J{self.random.randrange(300)}", 0.9, [" ", "", None]
            ),
            "sex": self.pick(["MALE", "MALE", "FEMALE", "", None]),
            "ethnicity": self.pick(["P", "Q", None]),
            "county": self.pick(["NORTH", "north", "ØST", "", None]),
            "remarks": self.pick(["", None, 'two\nlines, "quoted"']),
        }

    def records(self, count: int) -> list[dict]:
        rows = [self.record() for _ in range(count)]
        resubmitted_rows = [
            row | {"source_year": 2020, "remarks": row["remarks"] or None}
            for row in rows
        ]
        return rows + rows[: count // 20] + resubmitted_rows[-(count // 20) :]

    def updates(self, count: int) -> list[dict]:
        rows = []
        for update_id in self.random.sample(range(10 * count), count):
            changed_at = FEED_START + timedelta(minutes=10 * self.random.randrange(400))
            delay = self.pick(
                [timedelta(0), timedelta(1), timedelta(1, 0, 1), timedelta(40)]
            )
            op = self.pick(["upsert", "upsert", "upsert", "delete", "DELETE"])
            timestamps = {"changed_at": changed_at, "arrived_at": changed_at + delay}
            rows.append(self.record() | timestamps | {"update_id": update_id, "op": op})
        return rows + rows[: count // 10]

    def _line(self, fields: list[str | None]) -> str:
        def format_field(text: str) -> str:
            skip_quoting = not set(text) & set(',"') and self.random.random() < 0.8
            return text if skip_quoting else '"' + text.replace('"', '""') + '"'

        return ",".join(
            format_field((field or "").replace("\n", " ")) for field in fields
        )

    def _file(self) -> list[str]:
        columns = self.random.sample(
            COMMITMENT_COLUMNS, self._often(23, 0.6, [0, 3, 21])
        )
        columns += self._often([], 0.5, [["crime1"], ["county"]])
        id_header = self.pick(["", "label", "crime1"])
        csv_lines = [self._line([id_header, *map(header_name, columns)])]
        for _ in range(self.pick([0, 3, 9])):
            row = self.record()
            csv_lines.append(
                self._line([row[name] for name in ["record_id", *columns]])
            )
        return [
            self._often(
                line,
                0.85,
                [line[:30], line + ",", line.replace('"', ""), "", '"', 'a"b'],
            )
            for line in csv_lines
        ]

    def lines(self) -> list[dict]:
        file_names = [f"inmates{year}.csv" for year in range(1999, 2022)] + [
            "Inmates2005.csv"
        ]
        return [
            {
                "delivery_id": delivery_id,
                "file_name": file_name,
                "line_no": line_no,
                "line_text": text,
            }
            for delivery_id in (1, 2)
            for file_name in self.random.sample(file_names, 20)
            for line_no, text in enumerate(self._file(), self._often(1, 0.9, [2]))
        ]

    def saved_populations(self) -> list[dict]:
        return [
            {
                "export_id": export_id,
                "row_no": row_no,
                "compartment": "prison",
                "total_population": self.random.randrange(3),
                "time_step": time_step,
                "crime_type": crime_type,
            }
            for export_id, time_step in [
                (50, 220),
                (10, 225),
                (70, 225),
                (30, 226),
                (90, 240),
                (-4, 218),
            ]
            for row_no, crime_type in enumerate(self.random.sample(sorted(MINIMUMS), 6))
        ]


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Return edge-case rows for every table, keyed by table name."""
    generator = RowGenerator(seed)
    populations = generator.saved_populations()
    return {
        "custody_records": generator.records(1500),
        "record_updates": generator.updates(400),
        "record_lines": generator.lines(),
        "offence_minimums": [
            {"crime": crime, "mm": years} for crime, years in MINIMUMS.items()
        ],
        "saved_populations": populations,
        "saved_admissions": [
            {
                "export_id": export_id,
                "mo_no": time_step,
                "crime": crime or "",
                "mo_bin": 2**40 + time_step,
            }
            for export_id in (-4, 1614916590)
            for time_step, crime in enumerate(OFFENCE_NAMES, -3)
        ],
    }
