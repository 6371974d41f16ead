"""Machine learning jobs that run on the tables in a data directory.

Each training job saves its model and test metric to a new ``folder`` (scratch space by default)
and predicts with the saved model. Rows on or after ``test_from`` are held out from training.
"""

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from blotter.functions.geo import has_valid_coordinates
from blotter.models import anomalies, city, delay, forecasts, severity
from blotter.models.evaluation import report
from blotter.operators.batches import split_at_boundaries
from blotter.operators.joins import join_lookup
from blotter.reports.delays import with_delay
from blotter.sources.scratch import materialize, create_scratch_folder
from blotter.sources.tables import read_table, read_tables, replace_parquet

TEST_FROM = "2021-01-01"


def learn_severity(
    spark: SparkSession,
    data_dir: str,
    test_from: str = TEST_FROM,
    folder: str | None = None,
) -> DataFrame:
    """Train a severity classifier on analyst verdicts and label every stored incident."""
    folder = folder or create_scratch_folder(spark, "severity_model")
    incidents, reviews = read_tables(
        spark, data_dir, "crime_incidents", "severity_reviews"
    )
    training, test = (
        severity.count_verdict_examples(incidents, split)
        for split in split_at_boundaries(reviews, "reviewed_at", [test_from])
    )
    model = _save_and_load(severity.train_severity(training), folder)
    report(severity.score_severity(test, model), folder)
    return severity.predict_severity(incidents, model)


def learn_dispatch_delay(
    spark: SparkSession,
    data_dir: str,
    test_from: str = TEST_FROM,
    folder: str | None = None,
) -> DataFrame:
    """Train a dispatch delay model and predict the typical delay for the held-out incidents."""
    folder = folder or create_scratch_folder(spark, "delay_model")
    delays = with_delay(read_table(spark, data_dir, "crime_incidents"))
    training, test = split_at_boundaries(delays, "loaded_at", [test_from])
    model = _save_and_load(delay.train_delay(training), folder)
    predictions = materialize(delay.predict_delay(test, model))
    report(delay.score_delay(predictions, training), folder)
    return predictions


def learn_missing_city(
    spark: SparkSession,
    data_dir: str,
    test_from: str = TEST_FROM,
    folder: str | None = None,
) -> DataFrame:
    """Train a city model on coordinates and apply it to held-out and unmatched-city incidents."""
    folder = folder or create_scratch_folder(spark, "city_model")
    incidents, cities = read_tables(spark, data_dir, "crime_incidents", "cities")
    historical, test = split_at_boundaries(
        incidents.filter(has_valid_coordinates()), "loaded_at", [test_from]
    )
    training = join_lookup(historical, cities, ["city"], "left_semi")
    city_map = replace_parquet(city.train_city_map(training), f"{folder}/model")
    to_predict = join_lookup(historical, cities, ["city"], "left_anti").unionByName(
        test
    )
    predictions = materialize(city.predict_city(to_predict, city_map))
    labelled_predictions = join_lookup(predictions, cities, ["city"], "left_semi")
    report(city.score_city(labelled_predictions, city_map), folder)
    return predictions


def forecast_district_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Forecast each district's daily incident counts for 2021 from the previous three years."""
    tables = read_tables(spark, data_dir, "crime_incidents", "cities")
    forecast = materialize(forecasts.forecast_district_counts(*tables))
    report(
        forecasts.score_district_counts(forecast),
        folder or create_scratch_folder(spark, "forecast"),
    )
    return forecast.drop("baseline")


def forecast_hotspots(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Forecast the monthly incident probability in 2021 for each grid cell seen in training."""
    incidents = read_table(spark, data_dir, "crime_incidents")
    forecast = materialize(forecasts.forecast_hotspots(incidents))
    report(
        forecasts.score_hotspots(forecast),
        folder or create_scratch_folder(spark, "forecast"),
    )
    return forecast.drop("baseline")


def unusual_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and its main reason for every stored incident."""
    return anomalies.score_anomalies(read_table(spark, data_dir, "crime_incidents"))


def _save_and_load(model: Model | None, folder: str) -> Model | None:
    if model is None:
        return None
    model.save(f"{folder}/model")
    return type(model).load(f"{folder}/model")
