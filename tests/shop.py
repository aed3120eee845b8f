"""A small shop dataset whose expected results can be computed by hand. All names and addresses are fictional.

It triggers all thirteen reject rules and covers orders before and after a segment change (O1, O2), a month-first
date (O3), cascading rejects (P3, I6, R5), imputed values (I2), capped returns (I3) and a month without sales.
"""

from __future__ import annotations

import csv
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import create_local_df
from tillhouse.sources.exports import EXPORT_SCHEMAS, SOURCES, Exports

FIRST_DAY = date(2024, 7, 31)
LAST_DAY = date(2024, 10, 2)
AUGUST_DAY = date(2024, 8, 1)
OCTOBER_DAY = date(2024, 10, 1)

SOURCE_CSV_LINES = {
    "customers": [
        "C1,  jean-PIERRE d'arc ,jp@example.com,FRANCE,particulier,03/04/2023",
        "C2,élodie martin,, belgique ,PRO,25/12/2023",
        "C1,someone else,x@example.com,france,pro,01/01/2023",
        "C3,bad date,b@example.com,france,pro,31/02/2023",
        "C3,good date,g@example.com,france,pro,01/03/2023",
        "C4,ana lopez, ,espagne,Premium,15/06/2023",
    ],
    "customer_changes": [
        "C1,2024-10-01,PREMIUM",
        "C1,2024-08-01, pro",
        "C2,not-a-date,premium",
        "C9,2024-08-01,pro",
    ],
    "products": [
        "P1, Jardin ,6,10",
        "P2,,abc,20",
        "P3,Informatique,50,",
        "P4,Informatique,70,100",
    ],
    "orders": [
        "O1,C1,2024-07-31, Completed ,WEB",
        "O2,C1,2024-08-01,completed,mobile",
        "O3,C2,08/01/2024,COMPLETED,web",
        "O4,C4,2024-10-02,cancelled,web",
        ",C2,2024-08-01,completed,web",
        "O5,C2,not-a-date,completed,web",
        "O6,C1,2024-10-01,completed,web",
    ],
    "order_items": [
        "I1,O1,P1,4,10,0.1",
        "I2,O1,P2,1,,",
        "I3,O2,P4,2,100,0",
        "I4,O3,P1,5,10,0.2",
        "I1,O1,P1,9,10,0",
        "I5,O3,P1,0,10,0",
        "I6,O3,P3,1,60,0",
        "I7,O4,P1,1,10,0",
        "I8,O6,P4,3,90,0",
        "I9,O99,P1,1,10,0",
    ],
    "returns": [
        "R1,I1,1,2024-09-15",
        "R2,I3,1,2024-08-05",
        "R3,I3,2,2024-08-06",
        "R1,I1,3,2024-09-16",
        "R4,I4,deux,2024-08-05",
        "R5,I6,1,2024-08-05",
        "R6,I8,1,not-a-date",
    ],
}

FACT_COLUMNS = (
    "order_item_id",
    "customer_sk",
    "segment_at_order",
    "order_date",
    "qty_returned",
    "montant_net_de_retours",
)
EXPECTED_FACT_ROWS = [
    ("I1", 1, "Particulier", FIRST_DAY, 1, 26),
    ("I2", 1, "Particulier", FIRST_DAY, 0, 20),
    ("I3", 2, "Pro", AUGUST_DAY, 2, 0),
    ("I4", 4, "Pro", AUGUST_DAY, 0, 40),
    ("I8", 3, "Premium", OCTOBER_DAY, 0, 270),
]
EXPECTED_MART_ROWS = [
    ("2024-07", 46, 22, 5, 1),
    ("2024-08", 40, -130, 7, 2),
    ("2024-10", 270, 60, 3, 0),
]
EXPECTED_REJECTS = [
    ("customer_changes", "C2", "change_date invalide"),
    ("customers", "C1", "doublon customer_id"),
    ("customers", "C3", "doublon customer_id"),
    ("customers", "C3", "signup_date invalide"),
    ("order_items", "I1", "doublon order_item_id"),
    ("order_items", "I5", "quantity invalide (<= 0)"),
    ("order_items", "I6", "product_id orphelin"),
    ("orders", "O5", "order_date invalide"),
    ("orders", None, "order_id nul"),
    ("products", "P3", "list_price manquant"),
    ("returns", "R1", "doublon return_id"),
    ("returns", "R4", "qty_returned non numerique"),
    ("returns", "R5", "order_item_id orphelin"),
    ("returns", "R6", "return_date invalide"),
]


def parse_csv_lines(source: str, lines: list[str], first_row: int = 1) -> list[dict]:
    """Parse CSV lines of a source's required columns into raw rows, numbered from ``first_row``."""
    reader = csv.DictReader(lines, EXPORT_SCHEMAS[source].required)
    return [
        {
            "src_row": row_number,
            **{name: text or None for name, text in record.items()},
            "received_at": datetime(2024, 11, 1),
        }
        for row_number, record in enumerate(reader, start=first_row)
    ]


def raw(
    spark: SparkSession, source: str, lines: list[str], first_row: int = 1
) -> DataFrame:
    """Create a raw source DataFrame from CSV lines."""
    columns_ddl = ", ".join(
        f"{name} string" for name in EXPORT_SCHEMAS[source].required
    )
    rows = [
        tuple(record.values()) for record in parse_csv_lines(source, lines, first_row)
    ]
    return create_local_df(
        spark, rows, f"src_row bigint, {columns_ddl}, received_at timestamp_ntz"
    )


def exports(spark: SparkSession, **extra_lines: list[str]) -> Exports:
    """Return the shop's exports, appending ``extra_lines`` to the named sources."""
    return Exports(
        lambda source: raw(
            spark, source, SOURCE_CSV_LINES[source] + extra_lines.get(source, [])
        )
    )


def write_csv_exports(folder: Path, **extra_lines: list[str]) -> str:
    """Write the shop's exports as CSV files, appending ``extra_lines`` to the named sources."""
    folder.mkdir(parents=True)
    for source in {*SOURCES, *extra_lines}:
        lines = [
            ",".join(EXPORT_SCHEMAS[source].required),
            *SOURCE_CSV_LINES.get(source, []),
            *extra_lines.get(source, []),
        ]
        (folder / f"{source}_raw.csv").write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    return str(folder)
