"""City prediction from coordinates, for incidents whose city is missing or misspelt.

The model is a multi-resolution grid that maps each cell to a city by a weighted vote of the
training rows in and around it. Predictions use the finest cell that meets the vote threshold. This
gives precise boundaries where data is dense and tolerates a few mislabelled rows. The coarsest cell
covers the globe and serves as a fallback for every position.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.models.evaluation import build_scorecard
from blotter.operators.counts import sum_by_group, count_incidents, global_aggregate
from blotter.operators.joins import join_lookup
from blotter.sources.scratch import materialize

_CELLS_PER_DEGREE = 256
# A level-n cell is 2^n finest cells wide, ranging from about 400 metres to the whole globe.
_LEVELS = (0, 1, 2, 3, 4, 6, 9, 17)
# Minimum points for the winning city. A row scores 4 in its own cell, 2 or 1 in neighbouring cells.
_DECISIVE_VOTE_THRESHOLD = 12

_CELL_COLUMNS = ["level", "y", "x"]


def train_city_map(train_df: DataFrame) -> DataFrame:
    """Build the cell-to-city table from rows with a trusted ``city`` and valid coordinates."""
    counts = count_incidents(_with_finest_cell(train_df), "city", "north", "east")
    cell_counts = sum_by_group(
        _expand_to_levels(counts), [*_CELL_COLUMNS, "city"], "incidents"
    )
    neighbours_sql = ", ".join(
        f"struct(y + {dy} AS y, x + {dx} AS x, incidents * {4 >> (abs(dy) + abs(dx))} AS points)"
        for dy in (-1, 0, 1)
        for dx in (-1, 0, 1)
    )
    votes = cell_counts.selectExpr("level", "city", f"inline(array({neighbours_sql}))")
    return (
        sum_by_group(votes, [*_CELL_COLUMNS, "city"], "points")
        .filter(f"points >= {_DECISIVE_VOTE_THRESHOLD} OR level = {_LEVELS[-1]}")
        .groupBy(*_CELL_COLUMNS)
        .agg(F.expr("min_by(city, struct(-points, city)) AS predicted_city"))
    )


def predict_city(df: DataFrame, city_map: DataFrame) -> DataFrame:
    """Return each row's ``city`` and ``predicted_city``, which is null only for an empty model."""
    gridded_df = _with_finest_cell(df).select("record_no", "city", "north", "east")
    lookup_keys = _expand_to_levels(gridded_df.select("north", "east").distinct())
    cell_predictions = materialize(
        join_lookup(lookup_keys, city_map, _CELL_COLUMNS)
        .groupBy("north", "east")
        .agg(F.expr("min_by(predicted_city, level) AS predicted_city"))
    )
    return join_lookup(gridded_df, cell_predictions, ["north", "east"], "left").drop(
        "north", "east"
    )


def score_city(predictions: DataFrame, city_map: DataFrame) -> DataFrame:
    """Compare the accuracy of ``predictions`` with a majority-class baseline."""
    majority_city = global_aggregate(city_map, "max_by(predicted_city, level)")
    return build_scorecard(
        predictions.withColumn("largest", majority_city),
        "accuracy",
        "avg(int(predicted_city = city))",
        "avg(int(largest = city))",
    )


def _with_finest_cell(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        f"floor((latitude + 90) * {_CELLS_PER_DEGREE}) AS north",
        f"floor((longitude + 180) * {_CELLS_PER_DEGREE}) AS east",
    )


def _expand_to_levels(cells: DataFrame) -> DataFrame:
    levels = cells.withColumn("level", F.expr(f"explode(array{_LEVELS})"))
    return levels.selectExpr(
        "*", "shiftright(north, level) AS y", "shiftright(east, level) AS x"
    )
