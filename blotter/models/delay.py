"""A regression model of expected dispatch delay, used to identify unusually slow dispatches."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.models.evaluation import build_scorecard
from blotter.models.features import name_ngrams_sql, with_features
from blotter.operators.counts import global_aggregate
from blotter.sources.scratch import materialize

_TERMS_SQL = f"""{name_ngrams_sql("crime_name1")} || array(
    concat_ws('=', 'place', place), concat_ws('=', 'city', city), concat_ws('=', 'hour', hour))"""

# Cap predictions at e^25 seconds (over two thousand years) to keep them finite.
_MAX_LOG_DELAY = 25


def train_delay(delays: DataFrame) -> LinearRegressionModel | None:
    """Fit a ridge regression of the log delay on offence, premises, city and hour of the day.

    Rows with identical features are pre-aggregated to their mean and weighted by count. This gives
    the same fit with only one pass over the full data. Returns None for empty input.
    """
    aggregated_df = materialize(
        _with_hour(delays)
        .groupBy(F.expr("lower(crime_name1) AS crime_name1"), "place", "city", "hour")
        .agg(
            F.expr("avg(log1p(delay_seconds)) AS label"),
            F.expr("count(*) AS incidents"),
        )
    )
    if aggregated_df.isEmpty():
        return None
    regression = LinearRegression(
        weightCol="incidents",
        regParam=0.005,
        standardization=False,
        maxIter=30,
        solver="l-bfgs",
    )
    return regression.fit(with_features(aggregated_df, _TERMS_SQL))


def predict_delay(delays: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Return each row's actual ``delay_seconds`` and its ``predicted_seconds``."""
    if model is None:
        return delays.selectExpr(
            "record_no", "delay_seconds", "double(NULL) AS predicted_seconds"
        )
    return model.transform(with_features(_with_hour(delays), _TERMS_SQL)).selectExpr(
        "record_no",
        "delay_seconds",
        f"expm1(least(greatest(prediction, 0), {_MAX_LOG_DELAY})) AS predicted_seconds",
    )


def score_delay(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compare the model's mean absolute log error with a training-median baseline."""

    def error_sql(prediction_col: str) -> str:
        return f"avg(abs(log1p({prediction_col}) - log1p(delay_seconds)))"

    eval_df = predictions.withColumn(
        "usual", global_aggregate(train_df, "percentile_approx(delay_seconds, 0.5)")
    )
    return build_scorecard(
        eval_df,
        "mean absolute log error",
        error_sql("predicted_seconds"),
        error_sql("usual"),
    )


def _with_hour(delays: DataFrame) -> DataFrame:
    return delays.withColumn("hour", F.hour("start_ts"))
