"""Forecasts for the year following a range of full training years, compared with actuals."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import grid_cell_columns, has_valid_coordinates
from blotter.functions.times import month_start
from blotter.models.evaluation import build_scorecard
from blotter.operators.counts import sum_by_group, count_incidents, global_aggregate
from blotter.reports.districts import with_district
from blotter.sources.scratch import materialize

# Seasonal factors are smoothed with a uniform prior of this many incidents.
_PRIOR_INCIDENTS = 300
# Cap on a cell's monthly count, since a spike is a poor predictor of its other months.
_MONTHLY_CEILING = 6
# Yearly seasonality is modelled with Fourier terms of one and two cycles per year.
_FOURIER_TERMS = [
    f"{func}({k} * 2 * pi() * dayofyear(day) / 365.25D)"
    for k in (1, 2)
    for func in ("sin", "cos")
]


@dataclass(frozen=True)
class TrainingYears:
    """Training period from ``first`` to ``last`` inclusive, used to forecast the next year."""

    first: int = 2018
    last: int = 2020

    @property
    def target(self) -> int:
        """The year to forecast."""
        return self.last + 1

    @property
    def training_days(self) -> int:
        """The number of days in the training years."""
        return (date(self.target, 1, 1) - date(self.first, 1, 1)).days

    @property
    def training_months(self) -> int:
        """The number of months in the training years."""
        return 12 * (self.target - self.first)

    def select(self, incidents: DataFrame) -> DataFrame:
        """Filter to incidents that start in a training year or in the target year."""
        return incidents.filter(
            f"start_ts >= TIMESTAMP_NTZ '{self.first}-01-01'"
            f" AND start_ts < TIMESTAMP_NTZ '{self.target + 1}-01-01'"
        )


def forecast_district_counts(
    incidents: DataFrame, cities: DataFrame, years: TrainingYears = TrainingYears()
) -> DataFrame:
    """Return the ``forecast`` and actual ``incidents`` per district and day of the target year.

    The forecast is the district's level multiplied by weekday and seasonal factors shared by all
    districts. Daily counts are capped so that outliers, such as days of unrest, skew neither the
    level nor the factors. ``baseline`` is the district's uncapped daily mean.
    """
    city_counts = count_incidents(
        years.select(incidents), "city", F.expr("date(start_ts) AS day")
    )
    daily = materialize(
        sum_by_group(
            with_district(city_counts, cities), ["district", "day"], "incidents"
        )
    )
    mean_sql = f"sum(incidents) OVER (PARTITION BY district) / {years.training_days}"
    training = (
        daily.filter(f"year(day) < {years.target}")
        .withColumn("baseline", F.expr(mean_sql))
        .withColumn(
            "usual", F.expr("least(incidents, ceil(2 * baseline + 4 * sqrt(baseline)))")
        )
    )
    levels = training.groupBy("district", "baseline").agg(
        F.expr(f"sum(usual) / {years.training_days} AS level")
    )
    days_sql = (
        f"explode(sequence(DATE '{years.target}-01-01', DATE '{years.target}-12-31'))"
    )
    seasonality_sql = " + ".join(
        f"calendar.waves[{i}] * {term}" for i, term in enumerate(_FOURIER_TERMS)
    )
    return (
        levels.withColumns(
            {"calendar": _fit_seasonality(training), "day": F.expr(days_sql)}
        )
        .join(daily, ["district", "day"], "left")
        .selectExpr(
            "district",
            "day",
            "coalesce(incidents, 0) AS incidents",
            f"level * calendar.weekdays[weekday(day)] * greatest(1 + {seasonality_sql}, 0) AS forecast",
            "baseline",
        )
    )


def _fit_seasonality(training: DataFrame) -> Column:
    """Estimate the seven weekday factors and the Fourier coefficients of yearly seasonality."""
    total_sql = f"(sum(usual) + {_PRIOR_INCIDENTS})"
    weekday_factors_sql = ", ".join(
        f"(7 * sum(IF(weekday(day) = {weekday}, usual, 0)) + {_PRIOR_INCIDENTS}) / {total_sql}"
        for weekday in range(7)
    )
    coefficients_sql = ", ".join(
        f"2 * sum(usual * {term}) / {total_sql}" for term in _FOURIER_TERMS
    )
    return global_aggregate(
        training,
        f"struct(array({weekday_factors_sql}) AS weekdays, array({coefficients_sql}) AS waves)",
    )


def score_district_counts(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of the baseline."""
    return build_scorecard(
        forecasts,
        "absolute error",
        "sum(abs(forecast - incidents))",
        "sum(abs(baseline - incidents))",
    )


def forecast_hotspots(
    incidents: DataFrame,
    years: TrainingYears = TrainingYears(),
    cells_per_degree: int = 100,
) -> DataFrame:
    """Forecast the ``risk`` of at least one incident per grid cell and month of the target year.

    Only cells seen in training are included. Incidents are modelled as arriving at a per-cell rate
    multiplied by the month's seasonal factor. The rate has a gamma posterior estimated from all
    preceding months, so the risk is a negative binomial probability. ``baseline`` is a constant:
    the fraction of cell-months in the training period that had an incident.
    """
    cell_keys = ["lat_cell", "lon_cell"]
    monthly = materialize(
        count_incidents(
            years.select(incidents).filter(has_valid_coordinates()),
            *grid_cell_columns(cells_per_degree),
            month_start("start_ts").alias("month"),
        )
    )
    monthly = monthly.withColumn(
        "usual", F.expr(f"least(incidents, {_MONTHLY_CEILING})")
    )
    training = monthly.filter(f"year(month) < {years.target}")
    factors_sql = ", ".join(
        f"(12 * sum(IF(month(month) = {month}, usual, 0)) + {_PRIOR_INCIDENTS})"
        f" / (sum(usual) + {_PRIOR_INCIDENTS})"
        for month in range(1, 13)
    )
    cell_stats = training.groupBy(*cell_keys).agg(
        F.expr("sum(usual) AS trained"), F.expr("count(*) AS active_months")
    )
    window_sql = """OVER (PARTITION BY lat_cell, lon_cell ORDER BY month
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    # Subtract half an incident to offset selection bias: a cell is included only if it had one.
    gamma_shape_sql = f"trained - 0.5D + coalesce(sum(usual) {window_sql}, 0)"
    exposure_sql = f"({years.training_months} + coalesce(sum(season) {window_sql}, 0))"
    return (
        cell_stats.withColumns(
            {
                "factors": global_aggregate(training, f"array({factors_sql})"),
                "baseline": global_aggregate(
                    cell_stats, f"avg(active_months) / {years.training_months}"
                ),
            }
        )
        .selectExpr("*", "posexplode(factors) AS (index, season)")
        .withColumn("month", F.expr(f"make_date({years.target}, index + 1, 1)"))
        .join(monthly, [*cell_keys, "month"], "left")
        .fillna({"incidents": 0})
        .selectExpr(
            *cell_keys,
            "month",
            "incidents",
            f"1 - pow(1 + season / {exposure_sql}, -({gamma_shape_sql})) AS risk",
            "baseline",
        )
    )


def score_hotspots(forecasts: DataFrame) -> DataFrame:
    """Compute the Brier score (mean squared error) of the predicted risk and of the baseline."""

    def brier_score_sql(probability_col: str) -> str:
        return f"avg(pow({probability_col} - int(incidents > 0), 2))"

    return build_scorecard(
        forecasts, "Brier score", brier_score_sql("risk"), brier_score_sql("baseline")
    )
