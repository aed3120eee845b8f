"""Test reading CSV exports and partner files. The malformed files used here are synthetic."""

import csv
import gzip
import io
from random import Random

import pytest

from tests import shop
from tests.support import get_final_plan, session_settings
from tillhouse.frames import create_local_df
from tillhouse.functions.text import MISSING_TOKENS
from tillhouse.sources import order_files
from tillhouse.sources.order_files import ORDER_COLUMNS, REQUIRED_COLUMNS
from tillhouse.warehouse import curation, queries

HEADER = ",".join(REQUIRED_COLUMNS)


def write_csv_part(directory, name, rows, **dialect):
    path = directory / "customer_changes_raw.csv" / name
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, **dialect).writerows(
            [["new_segment", "my.note", "customer_id", "change_date"], *rows]
        )


@pytest.fixture
def small_blocks(spark):
    """Split every file into input partitions of a few lines each."""
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        yield


def write_files(directory, contents):
    (directory / "customer_changes_raw.csv").mkdir()
    for index, content in enumerate(contents):
        (directory / "customer_changes_raw.csv" / f"{index:03}.csv").write_bytes(
            content.encode()
        )


def parse_with_csv_module(content):
    records = [
        record for record in csv.reader(io.StringIO(content, newline="")) if record
    ][1:]
    return [
        [value or None for value in record] + [None] * (3 - len(record))
        for record in records
    ]


def test_missing_source_fails_before_writing(empty_warehouse, tmp_path):
    write_csv_part(tmp_path, "1.csv", [])
    with pytest.raises(FileNotFoundError, match="returns_raw.csv"):
        curation.curate_csv(empty_warehouse, str(tmp_path))
    assert not (tmp_path / "warehouse").exists()


def test_missing_column_fails_before_writing(empty_warehouse, tmp_path):
    csv_dir = shop.write_csv_exports(tmp_path / "csv")
    (tmp_path / "csv" / "returns_raw.csv").write_text(
        "return_id,order_item_id,return_date\n"
    )
    with pytest.raises(ValueError, match="returns lacks the columns qty_returned"):
        curation.curate_csv(empty_warehouse, csv_dir)
    assert not (tmp_path / "warehouse").exists()


def reference_split_records(content):
    """Parse CSV character by character; return the records and whether the input ends inside quotes."""
    text, position = content.removeprefix("\ufeff"), 0
    records = []
    fields = [""]
    at_field_start = True
    in_quotes = False
    while position < len(text):
        two_char_token = '""' if in_quotes else "\r\n"
        token = (
            two_char_token
            if text.startswith(two_char_token, position)
            else text[position]
        )
        position += len(token)
        if in_quotes:
            in_quotes = token != '"'
            fields[-1] += token[0] if in_quotes else ""
        elif token == ",":
            fields, at_field_start = [*fields, ""], True
        elif token in ("\n", "\r\n"):
            records += [fields] if len(fields) > 1 or not at_field_start else []
            fields, at_field_start = [""], True
        else:
            in_quotes = at_field_start and token == '"'
            at_field_start = False
            fields[-1] += "" if in_quotes else token
    return (
        records + ([fields] if len(fields) > 1 or not at_field_start else []),
        in_quotes,
    )


def reference_validate_file(content):
    """Return a file's (validation status, missing columns, record count) and the orders to load from it."""
    records, has_unclosed_quote = reference_split_records(content)
    if not records:
        return ("empty", None, None), []
    header, *body = records
    if missing_columns := [name for name in REQUIRED_COLUMNS if name not in header]:
        return ("missing_columns", ",".join(missing_columns), None), []
    if has_unclosed_quote or any(len(record) > len(header) for record in body):
        return ("malformed", None, None), []
    row_dicts = [dict(reversed(list(zip(header, record)))) for record in body]
    orders = [
        [
            None if row.get(name) in MISSING_TOKENS else row.get(name)
            for name in ORDER_COLUMNS
        ]
        for row in row_dicts
    ]
    return ("ok", None, len(body)), orders


@pytest.fixture(scope="module")
def odd_files(spark, tmp_path_factory):
    rng = Random(9)
    headers = [
        HEADER,
        f"\ufeff\r\n{HEADER},note",
        f'"status",note,{HEADER},till',
        HEADER.replace(",", ";"),
        "",
        "status",
    ]
    tokens = [
        "a",
        " 07",
        "N/A",
        ",",
        ",",
        '"',
        '""',
        '"x,\r\ny"',
        "\\",
        "\n",
        "\r\n",
        "\r",
        "é",
        "\u2028",
    ]
    contents = [
        "",
        "\ufeff",
        "\n\r\n",
        HEADER,
        f'{HEADER}\n"',
        f'{HEADER}\n""',
        f"{HEADER}\n,,,,,",
        f"{HEADER}\n,,,,",
    ]
    contents += [f'{HEADER},note\nO1,,,,,"' + 'long "" text\n' * 20_000 + '"']
    contents += [
        f"{rng.choice(headers)}\n" + "".join(rng.choices(tokens, k=size % 25))
        for size in range(900)
    ]
    files = [
        (file_id, f"{file_id}.csv", content) for file_id, content in enumerate(contents)
    ]
    directory = tmp_path_factory.mktemp("files")
    files_with_duplicates_df = create_local_df(
        spark, files + files[::7], "file_id bigint, file_name string, content string"
    )
    files_with_duplicates_df.write.parquet(str(directory / "order_files.parquet"))
    return str(directory)


def test_partner_file_validation_shuffles_results_but_not_content(spark, odd_files):
    plan = get_final_plan(
        order_files.validate_files(
            spark.read.parquet(f"{odd_files}/order_files.parquet")
        )
    )
    [shuffle] = [line for line in plan.splitlines() if "Exchange" in line]
    assert "content#" not in plan[: plan.index(shuffle)] + shuffle
