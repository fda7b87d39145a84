"""Generate small test tables of edge cases: ties, nulls, duplicates, near-duplicates and malformed text.

All names, identifiers and corrupted lines here are synthetic.
"""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from fieldtally import tables
from fieldtally.rules import DEFAULT_RULES
from tests.support import write_parquet

NAMES = [
    "Ann Lee",
    "ANN LEE",
    "Ann Lee  ",
    " Ann Lee",
    "Ann Lée",
    "Ann Le",
    "Anne Lee",
    "Bo Ray",
    "Bo Ray\t",
    "B",
    "𠮷 Ito",
]
NPIS = [
    "0000000001",
    "9000000002",
    "9000000003",
    "9000000003 ",
    "9000000003\n",
    "٩٠٠٠٠٠٠٠٠٣",
    "12",
    "",
    None,
]
CITIES = [
    "Reno",
    "RENO ",
    "o'varn-île",
    "29TH st",
    "st.louis  park",
    "\xa0cañon\t",
    "",
    "  ",
    None,
]
STATES = ["NV", "NV", "nv ", "TX", "TX", "VA", "NY", "PR", " TX", "Texas", "", None]
HOSPITALS = [
    "General",
    "GENERAL  ",
    "St. Luke, East",
    'The "Bone" Clinic',
    "",
    "",
    " ",
    None,
]
SPECIALTIES = [
    "Spine",
    "Hand|Wrist",
    " Orthopedic ",
    "Patient Handling",
    "spine",
    "Heart",
    "",
    None,
]
TYPES = [
    "Royalty",
    "Consulting",
    "Travel",
    "travel",
    "Meals & Events",
    "Other",
    "",
    None,
]
TEXTS = [
    *[
        'Nail 12"',
        '"',
        '""',
        'a,"b",c',
        "two\nlines",
        "cr\rlf\r\n",
        "back\\slash\\",
        '\\"',
        "nul\0",
        "#note",
        " pad ",
    ],
    *["NA", "N/A", "None", "null", "Ω€𠮷", "x" * 400, "", None, None],
]
LONG_MAKER = "Veltrana International Holdings for Joint Replacement and Trauma Care in the Northern Territories Limited"
MAKERS = [
    *[
        "Veltrana Inc",
        " veltrana inc\xa0",
        "Veltrana Ind",
        "Veltrna Inc",
        "Vetlrana Inc",
        "Vetrna Inx",
        "Axomere",
    ],
    *[
        "Axomer",
        "Quorrel Veltrana Venture",
        "Thrale & Fennow",
        "Fennow Thrale",
        "Thrale\nFennow",
        "Thrale\x85Fennow",
    ],
    *[
        "Fennow Thrale Medravo",
        "Jaskell",
        "Pellorin",
        "Pellorin Medical",
        "Cormidex, S.A.",
        "Acme",
        "",
        None,
    ],
    *[
        LONG_MAKER,
        LONG_MAKER.replace("Velt", "Vet").replace("Care", "Cares"),
        LONG_MAKER[:101],
        LONG_MAKER[2:101],
    ],
]
AMOUNT_TEXTS = [
    *[
        "$1,234.56",
        "12.5",
        "\xa0$ 7\t",
        "1e3",
        "+.5E1",
        "5.",
        "2.675",
        "-2.675",
        "0.004",
        "0.005",
        "0",
    ],
    *["1e-99999999999", "1e400"],
    *[
        "999999999999.99",
        "999999999999.995",
        "(5)",
        "1 000",
        "1_000",
        "٥",
        "NaN",
        "inf",
        "1d",
        ".",
        "",
        None,
    ],
]
DATE_TEXTS = [
    *[
        "1/5/2023",
        "12/31/2024",
        "01/01/2018",
        "2/29/2020",
        "12/31/2017",
        "1/1/2025",
        "2/29/2023",
        "13/1/2023",
    ],
    *[
        "0/1/2023",
        "2023-01-05",
        "1/5/23",
        "1/5/2023 ",
        "1/5/2023\n",
        "001/5/2023",
        "1/5/20233",
        "1/1/0000",
        "",
        None,
    ],
]
AMOUNTS = [
    "0",
    "0.01",
    "2.50",
    "10",
    "10",
    "10",
    "100",
    "108",
    "1500.50",
    "6000",
    "250000",
]
GEOGRAPHY = [
    (1, "NV", "Nevada", "West", "Desert"),
    (2, "TX", "Texas", "South", "Gulf"),
    (3, "VA", "Virginia", "South", "Coast"),
    (4, "NY", "New York", "Northeast", "Coast"),
    (5, "AK", "Alaska", "West", "Empty North"),
]

MAKER_HEADER = "Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name"
COMMON_HEADERS = [
    *[
        MAKER_HEADER,
        "Total_Amount_of_Payment_USDollars",
        "Date_of_Payment",
        "Recipient_State",
        "Recipient_City",
    ],
    "Nature_of_Payment_or_Transfer_of_Value",
]
LAYOUTS = {
    "general_2020.csv": COMMON_HEADERS,
    "general_2021.csv": [
        *[
            "Record_ID",
            "Physician_NPI",
            "Physician_First_Name",
            "Physician_Last_Name",
            "Physician_Specialty",
        ],
        *[*COMMON_HEADERS, "Name_of_Associated_Device_or_Medical_Supply"],
    ],
    "general_2022.csv": ["Record_ID", *COMMON_HEADERS],
    "general_2022_rev1.csv": [
        *reversed(COMMON_HEADERS),
        "COVERED_RECIPIENT_LAST_NAME",
        "Odd `header`.name",
    ],
    "general_2023_rev2.csv": [
        *["Contextual_Information", "Covered_Recipient_NPI"],
        *["Covered_Recipient_First_Name", "Covered_Recipient_Last_Name"],
        *[
            *COMMON_HEADERS,
            "Covered_Recipient_Specialty_1",
            "Teaching_Hospital_Name",
            "record_id",
        ],
    ],
}
OLD_HEADERS = {
    "physician_first_name": "covered_recipient_first_name",
    "physician_last_name": "covered_recipient_last_name",
    "physician_specialty": "covered_recipient_specialty_1",
    "covered_recipient_npi": "physician_npi",
}


class EdgeCaseTableGenerator(random.Random):
    """Generate rows for every input table by sampling the value lists above."""

    def write(self, output_dir: Path, rows: int) -> None:
        """Write each table as two Parquet files. If ``rows`` is 0, only the static tables are populated."""
        companies = [
            (key, name, "Niche", key == 1, key != 1)
            for key, name in enumerate(DEFAULT_RULES.company_names, 1)
        ]
        static_tables = {
            tables.DIM_COMPANY: companies,
            tables.DIM_GEOGRAPHY: GEOGRAPHY,
            tables.EXTRACT_FILES: [
                (name, ",".join(headers)) for name, headers in LAYOUTS.items()
            ],
        }
        records_by_table = {
            table: [dict(zip(table.columns, row)) for row in values]
            for table, values in static_tables.items()
        } | {
            tables.EXTRACT_LINES: [
                self.extract_line(line_id) for line_id in range(rows)
            ],
            tables.GENERAL_PAYMENTS: self.with_repeats(
                [self.disclosure() for _ in range(rows)]
            ),
            tables.RAW_PAYMENTS: self.with_repeats(
                [self.staged() for _ in range(rows)]
            ),
            tables.PAYMENT_CHANGES: self.with_repeats(
                [self.notice(change_id) for change_id in range(rows // 3)]
            ),
            tables.DIM_SURGEON: [
                {"surgeon_key": key - 3, **self.stored_surgeon()}
                for key in range(rows // 8)
            ],
            tables.FACT_PAYMENTS: [
                self.fact(key, rows // 8)
                for key in self.sample(range(-9, rows * 2), rows)
            ],
        }
        for table, records in records_by_table.items():
            for part in range(2):
                write_parquet(
                    output_dir / f"{table.name}.parquet" / f"part-{part}.parquet",
                    table,
                    records[part::2],
                )

    def with_repeats(self, records: list[dict]) -> list[dict]:
        return (
            records
            + self.sample(records, len(records) // 10)
            + records[:1] * (len(records) // 3)
        )

    def mostly(self, default: object, alternatives: list) -> object:
        return default if self.random() < 0.6 else self.choice(alternatives)

    def record_id(self) -> str | None:
        number = self.randrange(400)
        return self.choice(
            [f"r{number}"] * 12 + [f"R{number}", f"r{number} ", "", None]
        )

    def day(self) -> date:
        start = self.choice(
            [
                date(2019, 12, 30),
                date(2021, 1, 1),
                date(2022, 1, 1),
                date(2023, 1, 1),
                date(2023, 1, 30),
            ]
        )
        return start + timedelta(self.randrange(self.choice([4, 400])))

    def instant(self) -> datetime:
        return datetime(2024, 3, 9, tzinfo=UTC) + timedelta(
            hours=self.randrange(12) * 6, microseconds=-self.randrange(2)
        )

    def surgeon(self) -> dict:
        number = self.randrange(40)
        return {
            "surgeon_name": self.choice(
                [f"Pat Doe{number}", self.choice([*NAMES, "", "  ", None])]
            ),
            "npi": self.choice([f"91000000{self.randrange(60):02}", self.choice(NPIS)]),
            "specialty": self.mostly("Spine", SPECIALTIES),
            "city": self.mostly("Reno", CITIES),
            "state": self.mostly("NV", STATES),
            "hospital_name": self.choice([*HOSPITALS, f"Ward {number}"]),
        }

    def stored_surgeon(self) -> dict:
        surgeon = self.surgeon()
        return surgeon | {
            name: surgeon[name] or "" for name in ("surgeon_name", "state")
        }

    def payment(self) -> dict:
        payment_date = self.day()
        return {
            "payment_date": payment_date,
            "payment_year": self.choice([payment_date.year] * 15 + [2018, 2023]),
            "payment_month": self.choice([payment_date.month] * 15 + [12]),
            "payment_quarter": self.choice([(payment_date.month + 2) // 3] * 15 + [1]),
            "payment_usd": Decimal(self.choice(AMOUNTS)),
            "payment_type": self.choice(TYPES),
            "device_name": self.choice(TEXTS),
            "record_id": self.record_id(),
        }

    def staged(self) -> dict:
        company = self.mostly(
            "Veltrana",
            [
                "VELTRANA ",
                "Axomere",
                "axomere",
                "Jaskell Group",
                " Veltrana",
                "Acme",
                "",
            ],
        )
        record = {"company_name": company, **self.surgeon(), **self.payment()}
        edge_case_overrides = [
            {self.choice(list(record)): None},
            {"payment_usd": Decimal(self.choice(["-5", "999999999999.99"]))},
            {
                "payment_date": self.choice(
                    [
                        date(2017, 12, 31),
                        date(2025, 12, 31),
                        date(2026, 1, 1),
                        date(999, 2, 3),
                    ]
                )
            },
            {"surgeon_name": "Ann Lee", "state": "NV", "payment_usd": Decimal(10)},
        ]
        return record | self.mostly({}, edge_case_overrides)

    def notice(self, change_id: int) -> dict:
        change_type = self.choice(["ADD", "CHANGED", "DELETED", "deleted"])
        payload = {} if change_type == "DELETED" else self.staged()
        record_id = self.record_id() or "r0"
        return payload | {
            "change_id": change_id,
            "published_at": self.instant(),
            "change_type": change_type,
            "record_id": record_id,
        }

    def fact(self, key: int, num_surgeons: int) -> dict:
        record = self.payment()
        return record | {
            "payment_key": key,
            "company_key": self.mostly(1, [2, 2, 3, 5, 99]),
            "surgeon_key": self.choice(
                [1, self.randrange(-3, num_surgeons), self.randrange(-3, num_surgeons)]
            ),
            "geo_key": self.mostly(1, [2, 3, 4, 99]),
            "date_key": self.choice(
                [int(f"{record['payment_date']:%Y%m%d}")] * 40
                + [20230230, 20231301, 20260101, -1]
            ),
        }

    def disclosure(self) -> dict:
        payment_date = self.day()
        values = [
            self.record_id(),
            self.choice(["2022", "2023", "2023 ", None]),
            self.choice(["Practitioner", "Hospital", None]),
            self.choice(NPIS),
            self.choice(["Ann", " Ann ", "\N{IDEOGRAPHIC SPACE}Bo", "", None]),
            self.choice(["Lee", "de  la Ray\xa0", "", None]),
            self.mostly("Spine", SPECIALTIES),
            self.choice(CITIES),
            self.mostly("tx", STATES),
            self.choice(HOSPITALS),
            self.choice(["Kornadyne", self.choice(MAKERS)]),
            self.mostly(self.choice(AMOUNTS), AMOUNT_TEXTS),
            self.mostly(f"{payment_date:%m/%d/%Y}", DATE_TEXTS),
            self.choice(["Cash", None]),
            self.choice(
                [
                    "ROYALTY",
                    "Speaker, not consulting",
                    "Education",
                    "food on travel",
                    "Research",
                    "Gift",
                    None,
                ]
            ),
            self.choice(TEXTS),
            self.choice(TEXTS),
            self.instant(),
        ]
        return dict(zip(tables.GENERAL_PAYMENTS.columns, values, strict=True))

    def extract_line(self, line_id: int) -> dict:
        file_name = self.choice([*LAYOUTS, "general_2021.csv", "general_2023_rev2.csv"])
        disclosure = self.disclosure()
        values = (
            disclosure.get(OLD_HEADERS.get(header.lower(), header.lower()))
            for header in LAYOUTS[file_name]
        )
        fields = [(value or "").replace("\r", "").replace("\n", "") for value in values]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(fields)
        line = buffer.getvalue()
        truncated_line = line[: self.randrange(len(line))]
        malformed_lines = [
            "",
            " ",
            "\t",
            ",",
            '""',
            f"{line},",
            f"{line},,x",
            truncated_line,
            ",".join(LAYOUTS[file_name]),
        ]
        line = self.choice([line, line, self.choice(malformed_lines)])
        return {
            "line_id": line_id,
            "file_name": file_name,
            "line_bytes": line.encode("latin-1", "replace"),
        }
