"""Validators for the six sources. Each casts and normalizes a raw table and flags rows to quarantine.

A validator returns every input row, with a ``reject_reason`` for those that fail a rule. Unknown
columns pass through. Keys are compared exactly, and foreign keys are checked against the clean
parent table, so rejecting a product cascades to its order lines and their returns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_date, parse_free_form_date
from tillhouse.functions.numbers import (
    DISCOUNT_TYPE,
    PRICE_TYPE,
    QUANTITY_TYPE,
    parse_number,
)
from tillhouse.functions.text import is_blank, lower_label, strip, title_label
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sieve import flag_bloom_matches
from tillhouse.operators.validation import (
    REJECT_REASON_COLUMN,
    apply_rules,
    keep_first_per_key,
    flag_duplicates,
    find_duplicate_keys,
)
from tillhouse.plans.dimensions import get_latest_products
from tillhouse.sources.exports import EXPORT_SCHEMAS
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import COMPACT_WRITE_OPTIONS

# Reject reasons per source, as stored in the quarantine table, in rule evaluation order.
REJECT_REASONS = {
    "customers": ("doublon customer_id", "signup_date invalide"),
    "customer_changes": ("change_date invalide",),
    "products": ("list_price manquant",),
    "orders": ("order_id nul", "order_date invalide"),
    "order_items": (
        "doublon order_item_id",
        "quantity invalide (<= 0)",
        "product_id orphelin",
    ),
    "returns": (
        "doublon return_id",
        "qty_returned non numerique",
        "order_item_id orphelin",
        "return_date invalide",
    ),
}
# Sources deduplicated to the first row per key, and the reject reason for their duplicates.
DUPLICATE_REASONS = {
    source: REJECT_REASONS[source][0]
    for source in ("customers", "order_items", "returns")
}
# Sources with a foreign key, and the reject reason for rows without a clean parent.
ORPHAN_REASONS = {
    source: REJECT_REASONS[source][2] for source in ("order_items", "returns")
}
DEFAULT_CATEGORY = "Non categorise"

LABEL_COLUMNS: dict[str, dict[str, Callable[[Column | str], Column]]] = {
    "customers": {
        "full_name": title_label,
        "country": title_label,
        "segment": title_label,
    },
    "customer_changes": {"new_segment": title_label},
    "products": {"category": strip},
    "orders": {"status": lower_label, "channel": lower_label},
}
NUMBER_COLUMNS = {
    "products": {"unit_cost": PRICE_TYPE, "list_price": PRICE_TYPE},
    "order_items": {
        "quantity": QUANTITY_TYPE,
        "unit_price": PRICE_TYPE,
        "discount_pct": DISCOUNT_TYPE,
    },
    "returns": {"qty_returned": QUANTITY_TYPE},
}
DATE_COLUMNS = {
    "customers": "signup_date",
    "customer_changes": "change_date",
    "orders": "order_date",
    "returns": "return_date",
}
DAY_FIRST_SOURCES = ("customers",)
# Matches strings that are guaranteed to parse as a price.
_PLAIN_PRICE_PATTERN = r"\A[0-9]{1,9}+(?:\.[0-9]{1,4}+)?+\z"


def flag_source_duplicates(source: str, raw_df: DataFrame) -> DataFrame:
    """Flag the duplicates that the validator will reject. Requires no parent table.

    The validator accepts the result in place of ``raw_df``; otherwise it runs this step itself.
    """
    if source not in DUPLICATE_REASONS or "_repeat" in raw_df.columns:
        return raw_df
    return flag_duplicates(raw_df, EXPORT_SCHEMAS[source].key, "src_row", "_repeat")


def deduplicate_source(source: str, raw_df: DataFrame) -> DataFrame:
    """Drop duplicates instead of flagging them, for callers that need only the clean rows."""
    if source not in DUPLICATE_REASONS:
        return raw_df
    return keep_first_per_key(raw_df, EXPORT_SCHEMAS[source].key, "src_row").withColumn(
        "_repeat", F.lit(False)
    )


def _parse_source(
    raw_df: DataFrame, source: str, free_form_dates: bool = False
) -> DataFrame:
    """Parse the label, numeric and date columns of a source, and flag its duplicates as ``_repeat``."""
    columns = {
        name: normalize(name)
        for name, normalize in LABEL_COLUMNS.get(source, {}).items()
    }
    columns |= {
        name: parse_number(name, dtype)
        for name, dtype in NUMBER_COLUMNS.get(source, {}).items()
    }
    if name := DATE_COLUMNS.get(source):
        day_first = source in DAY_FIRST_SOURCES
        columns[name] = parse_date(name, day_first)
        if free_form_dates:
            columns[name] = F.coalesce(
                columns[name], parse_free_form_date(name, day_first)
            )
    return flag_source_duplicates(source, raw_df).withColumns(columns)


def _apply_reject_rules(df: DataFrame, source: str, *conditions: str) -> DataFrame:
    """Apply one SQL condition for each reject reason of the source."""
    rules = dict(zip(REJECT_REASONS[source], map(F.expr, conditions), strict=True))
    return apply_rules(df, rules).drop("_repeat")


def validate_customers(
    raw_df: DataFrame, *, free_form_dates: bool = False
) -> DataFrame:
    """Reject duplicate customers and invalid signup dates, and flag missing emails."""
    df = _parse_source(raw_df, "customers", free_form_dates).withColumn(
        "email_manquant", is_blank("email")
    )
    df = df.withColumn("email", F.expr("IF(email_manquant, NULL, email)"))
    return _apply_reject_rules(df, "customers", "_repeat", "signup_date IS NULL")


def check_customer_changes(
    raw_df: DataFrame, *, free_form_dates: bool = False
) -> DataFrame:
    """Reject segment changes with an invalid date. Duplicates and unknown customers are allowed."""
    df = _parse_source(raw_df, "customer_changes", free_form_dates)
    return _apply_reject_rules(df, "customer_changes", "change_date IS NULL")


def check_products(raw_df: DataFrame) -> DataFrame:
    """Reject products without a price and default blank categories. Duplicates are allowed."""
    df = _parse_source(raw_df, "products").withColumn(
        "category", F.coalesce("category", F.lit(DEFAULT_CATEGORY))
    )
    return _apply_reject_rules(df, "products", "list_price IS NULL")


def check_orders(raw_df: DataFrame, *, free_form_dates: bool = False) -> DataFrame:
    """Reject orders with a blank id or an invalid date. Duplicates and all statuses are allowed."""
    df = _parse_source(raw_df, "orders", free_form_dates).withColumn(
        "_no_id", is_blank("order_id")
    )
    return _apply_reject_rules(df, "orders", "_no_id", "order_date IS NULL").drop(
        "_no_id"
    )


def validate_order_items(raw_df: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Reject order lines that are duplicates, lack a positive quantity or have no product in ``catalogue_df``.

    A missing price defaults to the catalogue's ``list_price`` and is flagged as ``price_filled``. A
    missing discount defaults to 0. Any other catalogue columns are added to the lines.
    """
    return _apply_order_item_rules(
        _join_catalogue(_parse_source(raw_df, "order_items"), catalogue_df)
    )


def find_duplicate_line_ids(raw_df: DataFrame) -> DataFrame:
    """Materialize the duplicate keys of an order lines export. Requires no parent table."""
    return materialize(find_duplicate_keys(raw_df, "order_item_id", "src_row"))


def count_lines_per_product(raw_df: DataFrame) -> DataFrame:
    """Materialize the ``count`` of an export's order lines per ``product_id``, including null."""
    return materialize(raw_df.groupBy("product_id").count(), COMPACT_WRITE_OPTIONS)


def validate_exported_order_items(
    raw_df: DataFrame,
    products_df: DataFrame,
    duplicate_ids_df: DataFrame | None = None,
    line_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Apply the ``validate_order_items`` rules to a full export that is cheap to rescan, given clean products.

    A line with a unique id, a price and a known product needs no join. The ids are therefore checked
    separately, and one scan selects the few remaining lines, which are the only ones shuffled.
    ``duplicate_ids_df`` and ``line_counts_df`` accept precomputed results of
    ``find_duplicate_line_ids`` and ``count_lines_per_product``.
    """
    duplicate_ids_df = (
        find_duplicate_line_ids(raw_df)
        if duplicate_ids_df is None
        else duplicate_ids_df
    )
    catalogue_df = get_latest_products(products_df, "list_price")
    product_ids_df = (
        raw_df.select("product_id").distinct()
        if line_counts_df is None
        else line_counts_df.select("product_id")
    )
    unknown_products_df = lookup_join(
        product_ids_df, catalogue_df.dropna(), "product_id", "left_anti"
    )
    bloom_flagged_df = flag_bloom_matches(
        raw_df, duplicate_ids_df, "order_item_id", "_may_repeat"
    )
    bloom_flagged_df = flag_bloom_matches(
        bloom_flagged_df, unknown_products_df, "product_id", "_may_be_unknown"
    )
    can_skip_join = F.expr(
        f"NOT _may_repeat AND NOT _may_be_unknown AND (unit_price RLIKE r'{_PLAIN_PRICE_PATTERN}') IS true"
    )
    fast_path_df = bloom_flagged_df.filter(can_skip_join).withColumn(
        "_is_listed", F.lit(True)
    )
    joined_df = _join_catalogue(
        lookup_join(
            bloom_flagged_df.filter(~can_skip_join),
            duplicate_ids_df,
            "order_item_id",
            match_nulls=True,
        ),
        catalogue_df,
    )
    lines_df = joined_df.unionByName(fast_path_df, allowMissingColumns=True).drop(
        "_may_repeat", "_may_be_unknown"
    )
    flagged_df = lines_df.withColumn(
        "_repeat", F.expr("(src_row > _first) IS true")
    ).drop("_first")
    return _apply_order_item_rules(_parse_source(flagged_df, "order_items"))


def _join_catalogue(lines_df: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        lines_df,
        catalogue_df.withColumnRenamed("list_price", "_list_price"),
        "product_id",
    )
    return joined_df.withColumn("_is_listed", F.col("_list_price").isNotNull())


def _apply_order_item_rules(parsed_df: DataFrame) -> DataFrame:
    df = parsed_df.withColumns(
        {
            "price_filled": F.expr("unit_price IS NULL"),
            "unit_price": F.expr("coalesce(unit_price, _list_price)"),
            "discount_pct": F.expr(
                f"coalesce(discount_pct, CAST(0 AS {DISCOUNT_TYPE}))"
            ),
        }
    )
    rules = ("_repeat", "quantity IS NULL OR quantity <= 0", "NOT _is_listed")
    return _apply_reject_rules(df, "order_items", *rules).drop(
        "_list_price", "_is_listed"
    )


def validate_returns(
    raw_df: DataFrame,
    order_items: DataFrame | None,
    *,
    free_form_dates: bool = False,
    inherit: Sequence[str] = (),
) -> DataFrame:
    """Reject returns that are duplicates or lack a numeric quantity, a clean order line or a valid date.

    Pass ``None`` for ``order_items`` when the result is joined to the clean lines anyway: that join
    drops the orphans, and the largest table is read once instead of twice. ``inherit`` lists the
    order line columns to copy to each return.
    """
    df = _parse_source(raw_df, "returns", free_form_dates)
    if order_items is None:
        df = df.withColumn("_has_line", F.expr("order_item_id IS NOT NULL"))
    else:
        # Force a sort-merge join: line ids compress so well that Spark would broadcast millions of them.
        lines_df = order_items.selectExpr(
            "order_item_id", "true AS _has_line", *inherit
        ).hint("merge")
        df = lookup_join(df, lines_df, "order_item_id")
    rules = (
        "_repeat",
        "qty_returned IS NULL",
        "_has_line IS NOT true",
        "return_date IS NULL",
    )
    return _apply_reject_rules(df, "returns", *rules).drop("_has_line")


def validate_source(
    source: str,
    raw_df: DataFrame,
    get_clean_table: Callable[[str], DataFrame],
    *,
    free_form_dates: bool = False,
) -> DataFrame:
    """Run the validator for ``source``. ``get_clean_table`` returns a parent source's clean rows by name."""
    date_options = {"free_form_dates": free_form_dates}
    match source:
        case "customers":
            return validate_customers(raw_df, **date_options)
        case "customer_changes":
            return check_customer_changes(raw_df, **date_options)
        case "products":
            return check_products(raw_df)
        case "orders" | "order_fixes":
            return check_orders(raw_df, **date_options)
        case "order_items":
            return validate_order_items(
                raw_df, get_latest_products(get_clean_table("products"), "list_price")
            )
        case "returns":
            return validate_returns(
                raw_df, get_clean_table("order_items"), **date_options
            )
    raise ValueError(f"unknown source {source!r}")


def build_quarantine_records(
    source: str, rejected_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Project rejected rows to the shared quarantine schema, plus ``extra_cols``."""
    key = EXPORT_SCHEMAS[source].key
    return rejected_df.selectExpr(
        f"'{source}' AS source",
        "src_row",
        f"{key} AS business_key",
        f"{REJECT_REASON_COLUMN} AS reason",
        *extra_cols,
    )
