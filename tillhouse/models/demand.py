"""Daily demand forecast per category: recent level * weekday factor * last year's seasonal factor.

Weekday and seasonal factors are pooled across categories, because per-category daily sales are noisy.
"""

from __future__ import annotations

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_range
from tillhouse.plans.kpis import build_measure_aggregates
from tillhouse.storage.scratch import materialize

_LEVEL_WINDOW_DAYS = 8 * 7
_SEASONAL_LAG = timedelta(weeks=52)
# Cap daily units at this multiple of the median, so that one bulk order does not inflate the level.
_OUTLIER_FACTOR = 2


def forecast_daily_units(
    fact: DataFrame, start_date: date | str, end_date: date | str
) -> DataFrame:
    """Forecast units per category and day over a date range, using only the history before it.

    ``qte_vendue`` holds the actual units sold, for evaluation.
    """
    horizon = day_range(start_date, end_date)
    start_literal = f"DATE '{horizon[0]}'"
    daily_sales = materialize(
        fact.groupBy("category", "order_date").agg(
            *build_measure_aggregates("qte_vendue")
        )
    )
    history = daily_sales.filter(f"order_date < {start_literal}").withColumn(
        "units", F.col("qte_vendue").cast("double")
    )

    # Collects only one row per calendar day.
    daily_totals = {
        row[0]: row[1]
        for row in history.groupBy("order_date")
        .agg(F.sum("qte_vendue").cast("double"))
        .collect()
    }
    recent_days = [
        horizon[0] - timedelta(days=lag) for lag in range(1, _LEVEL_WINDOW_DAYS + 1)
    ]
    num_history_days = (
        sum(day >= min(daily_totals, default=day) for day in recent_days) or 1
    )
    weekday_factors = F.lit(_compute_weekday_factors(daily_totals, horizon[0]))

    weekday_adjusted = history.withColumn(
        "units", F.try_divide("units", weekday_factors[F.weekday("order_date")])
    )
    recent_units = weekday_adjusted.groupBy("category").agg(
        F.expr(
            f"sort_array(collect_list(units) FILTER (WHERE order_date >= DATE '{recent_days[-1]}')) AS days"
        )
    )
    capped_sum_expr = f"aggregate(days, 0D, (total, day) -> total + least(day, {_OUTLIER_FACTOR} * days[size(days) div 2]))"
    forecast_levels = recent_units.select(
        "category",
        (
            F.expr(capped_sum_expr)
            / num_history_days
            * _compute_seasonal_factor(daily_totals, recent_days, horizon)
        ).alias("level"),
        F.expr(
            f"explode(sequence({start_literal}, DATE '{horizon[-1]}')) AS order_date"
        ),
    )
    return forecast_levels.join(daily_sales, ["category", "order_date"], "left").select(
        "category",
        "order_date",
        F.expr("coalesce(qte_vendue, 0) AS qte_vendue"),
        (F.col("level") * weekday_factors[F.weekday("order_date")]).alias(
            "forecast_units"
        ),
    )


def _compute_weekday_factors(
    daily_totals: dict[date, float], start_date: date
) -> list[float]:
    """Return each weekday's median units over the last year relative to the mean of the medians, Monday first."""
    days = [day for day in daily_totals if day >= start_date - _SEASONAL_LAG]
    units_by_weekday = [
        sorted(daily_totals[day] for day in days if day.weekday() == weekday)
        for weekday in range(7)
    ]
    if min(map(len, units_by_weekday)) < 3:
        return [1.0] * 7
    medians = [units[len(units) // 2] for units in units_by_weekday]
    return [median / fmean(medians) for median in medians]


def _compute_seasonal_factor(
    daily_totals: dict[date, float], recent_days: list[date], horizon: list[date]
) -> float:
    """Return last year's ratio of mean units in the horizon to the recent window, or 1 if history is insufficient."""
    recent_units, horizon_units = (
        [
            daily_totals[day - _SEASONAL_LAG]
            for day in days
            if day - _SEASONAL_LAG in daily_totals
        ]
        for days in (recent_days, horizon)
    )
    if (
        len(recent_units) < len(recent_days) / 2
        or len(horizon_units) < len(horizon) / 2
    ):
        return 1.0
    return fmean(horizon_units) / fmean(recent_units)
