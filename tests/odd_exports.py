"""Small edge-case exports for tests. All values are synthetic, and many are deliberately malformed.

The data includes duplicate, null and orphaned keys, one hot key per entity holding a third of the rows,
numbers at the limits of their types, and dates clustered around the days that the jobs load.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

_MISSING_VALUES = [None, "", "N/A", "nan", " ", "\xa0\t"]
_NAMES = [
    "éva-LOU d'arn",
    "ÉVA-lou D'ARN\xa0",
    'Smith, "Jo"',
    "e\u0301mile 2nd",
    "李 wei",
    "back\\slash\\",
]
_SEGMENTS = ["pro", " PRO", "Premium", "grand compte", "particulier"]
_STATUSES = ["completed"] * 5 + ["\tCOMPLETED ", "cancelled", "complete"]
_QUANTITIES = [
    "1",
    "1",
    "2",
    "3",
    " 4 ",
    "+5",
    "2.5",
    "1e1",
    ".0005",
    "0.0004",
    "0",
    "-1",
    "2d",
    "1e9",
]
_PRICES = ["10", "19.99", "7.12345", "5.", "120", "0", "-3", "12,5", "inf", "1E2"]
_DISCOUNTS = ["0", "0", "0.1", "0.10005", "0.25", "1", "15", "-0.1", "10%", "1000"]
_NOTES = [
    "plain",
    'said "no", twice',
    "two\nlines",
    "cr\r\nlf",
    "ends in \\",
    "#first",
    "🙂",
    '"',
    " padded ",
]
_INVALID_DATES = [
    "31/02/2024",
    "2024-13-01",
    "5 Jul 2024",
    "20240705",
    "2024/07-05",
    "9999-12-31",
    "soon",
]
_HIGH_VOLUME_DATES = [
    date(2024, 11, 28),
    date(2024, 11, 29),
    date(2024, 12, 31),
    date(2025, 5, 20),
    date(2025, 6, 30),
]


def generate_edge_case_exports(seed: int = 1) -> dict[str, list[dict]]:
    """Generate raw rows for every source, keyed by source name."""
    rng = Random(seed)

    def random_value(choices: list[str]) -> str | None:
        return rng.choice(_MISSING_VALUES if rng.random() < 0.06 else choices)

    def random_key(prefix: str, count: int, skewed: bool = False) -> str | None:
        number = 0 if skewed and rng.random() < 1 / 3 else rng.randrange(count + 2)
        return random_value(
            [f"{prefix}{number}"] * 20
            + [f" {prefix}{number}", f"{prefix.lower()}{number}"]
        )

    def make_primary_key(prefix: str, index: int, duplicate_rate: float) -> str | None:
        return (
            random_key(prefix, index)
            if index and rng.random() < duplicate_rate
            else f"{prefix}{index}"
        )

    def random_date(*extra_choices: str) -> str | None:
        uniform_date = date(2024, 1, 1) + timedelta(days=rng.randrange(600))
        chosen_date = rng.choice(
            [uniform_date, uniform_date, rng.choice(_HIGH_VOLUME_DATES)]
        )
        date_format = rng.choice(
            ["%Y-%m-%d"] * 4 + ["%d/%m/%Y", "%m.%d.%Y", " %Y/%m/%dT23:59:00-08:00"]
        )
        return random_value(
            [chosen_date.strftime(date_format)] * 12
            + [rng.choice(_INVALID_DATES), *extra_choices]
        )

    def make_customer(index: int) -> dict:
        return {
            "customer_id": make_primary_key("C", index, 0.25),
            "full_name": random_value(_NAMES),
            "email": random_value(
                [
                    "none@example.com",
                    f"u{index // 2}@example.com",
                    f" U{index // 3}@EXAMPLE.COM",
                ]
            ),
            "country": random_value(["france", "FRANCE ", "pays-bas"]),
            "segment": random_value(_SEGMENTS),
            "signup_date": random_date(*["03/04/2023"] * 8) if index else "03/04/2023",
        }

    def make_customer_change(index: int) -> dict:
        change_date = random_date("1899-12-31", "1900-01-01", "2261-12-31")
        return {
            "customer_id": random_key("C", 60, skewed=True),
            "change_date": change_date,
            "new_segment": random_value(_SEGMENTS),
        }

    def make_product(index: int) -> dict:
        return {
            "product_id": make_primary_key("P", index, 0.3),
            "product_name": random_value(["Garden hose", "GARDEN rake", "usb cable"]),
            "category": random_value(
                ["Jardin", " Jardin", "JARDIN", "Informatique", "Non categorise"]
            ),
            "unit_cost": random_value(_PRICES),
            "list_price": random_value(_PRICES) if index else "10",
            "description": random_value(_NOTES),
        }

    def make_order(index: int) -> dict:
        return {
            "order_id": make_primary_key("O", index, 0.2),
            "customer_id": random_key("C", 60, skewed=True),
            "order_date": random_date() if index else "2024-11-29",
            "status": random_value(_STATUSES) if index else "completed",
            "channel": random_value(["web", "WEB ", "Place de Marché"]),
        }

    def make_order_item(index: int) -> dict:
        use_extreme_values = index % 200 == 7
        return {
            "order_item_id": make_primary_key("I", index, 0.15),
            "order_id": random_key("O", 200, skewed=True),
            "product_id": random_key("P", 30, skewed=True),
            "quantity": (
                "999999999.999" if use_extreme_values else random_value(_QUANTITIES)
            ),
            "unit_price": (
                "9999999999.9999" if use_extreme_values else random_value(_PRICES)
            ),
            "discount_pct": (
                "-999.9999" if use_extreme_values else random_value(_DISCOUNTS)
            ),
        } | ({} if index else {"order_id": "O0", "product_id": "P0", "quantity": "40"})

    def make_return(index: int) -> dict:
        return {
            "return_id": make_primary_key("R", index, 0.2),
            "order_item_id": random_key("I", 1200, skewed=True),
            "qty_returned": random_value(_QUANTITIES),
            "return_date": random_date(),
            "return_note": random_value(_NOTES),
        }

    def generate_rows(make_row, count: int) -> list[dict]:
        arrival_times = [
            datetime(2024, 1, 1) + timedelta(hours=12 * rng.randrange(1200))
            for _ in range(count)
        ]
        rows = [
            {
                "src_row": 3 * index + 1,
                **make_row(index),
                "received_at": arrival_times[index],
            }
            for index in range(count)
        ]
        return rng.sample(rows, count)

    return {
        "customers": generate_rows(make_customer, 60),
        "customer_changes": generate_rows(make_customer_change, 150),
        "products": generate_rows(make_product, 30),
        "orders": generate_rows(make_order, 200),
        "order_items": generate_rows(make_order_item, 1200),
        "returns": generate_rows(make_return, 400),
        "order_fixes": generate_rows(
            lambda index: make_order(index + 1)
            | {"order_id": random_key("O", 200, skewed=True)},
            50,
        ),
    }
