"""Tests that the models beat their baselines on a time-based holdout set, without data leakage."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from blotter.models import city, delay, forecasts, queries, severity
from blotter.models.anomalies import score_anomalies
from blotter.reports.delays import with_delay
from blotter.sources.tables import read_table, read_tables
from blotter.statements import load_statement
from tests.support import (
    assert_matches_sql,
    at,
    connect_duckdb,
    make_incidents,
    table,
    collect_sorted,
)


def query_duckdb_row(data_dir: str, result_df, sql: str) -> tuple:
    """Run ``sql`` in DuckDB with ``result_df`` registered as ``result``; return the first row."""
    connection = connect_duckdb(data_dir)
    connection.register("result", result_df.toArrow())
    return connection.sql(sql).fetchall()[0]


def read_evaluation_metrics(spark, model_dir) -> tuple:
    return collect_sorted(
        spark.read.parquet(f"{model_dir}/evaluation"), "model", "baseline"
    )[0]


def test_severity_model_beats_keyword_baseline(spark, data_dir, tmp_path):
    result_df = queries.learn_severity(spark, data_dir, folder=str(tmp_path))
    expected_sql = f"SELECT record_no, severity AS rule_severity FROM ({load_statement('labelled')})"
    assert_matches_sql(
        result_df.select("record_no", "rule_severity"), expected_sql, data_dir
    )
    assert result_df.where("(confidence BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()
    model_accuracy, baseline_accuracy = query_duckdb_row(
        data_dir,
        result_df,
        """
        SELECT avg((learned_severity = verdict)::INT), avg((rule_severity = verdict)::INT)
        FROM result JOIN crime_incidents USING (record_no)
        JOIN (SELECT DISTINCT * FROM severity_reviews) USING (incident_id)
        WHERE reviewed_at >= '2021-01-01'""",
    )
    assert model_accuracy >= 0.8 and model_accuracy > baseline_accuracy
    assert read_evaluation_metrics(spark, tmp_path) == pytest.approx(
        (model_accuracy, baseline_accuracy)
    )


@pytest.mark.parametrize("verdicts", [[], ["MINOR"], ["MINOR", "SEVERE"]])
def test_severity_model_handles_few_or_no_reviews(spark, verdicts):
    crime_names = ["Noise", "Shooting", "NOISE", "nosie", None]
    incidents_df = make_incidents(
        spark,
        *(
            {"incident_id": str(i), "crime_name1": name}
            for i, name in enumerate(crime_names)
        ),
    )
    reviews = [
        {"incident_id": str(i), "verdict": verdict}
        for i, verdict in enumerate(verdicts)
    ]
    examples = severity.count_verdict_examples(
        incidents_df, table(spark, "severity_reviews", reviews)
    )
    predictions = collect_sorted(
        severity.predict_severity(incidents_df, severity.train_severity(examples))
    )
    assert {row[2] for row in predictions} == set(verdicts or [None])
    assert predictions[0][1:] == predictions[2][1:]


def test_delay_model_beats_median_baseline(spark, data_dir, tmp_path):
    result_df = queries.learn_dispatch_delay(spark, data_dir, folder=str(tmp_path))
    delays_sql = f"({load_statement('delays')})"
    holdout_sql = f"SELECT record_no, delay_seconds FROM {delays_sql} WHERE loaded_at >= '2021-01-01'"
    assert_matches_sql(result_df.drop("predicted_seconds"), holdout_sql, data_dir)
    model_error, baseline_error = query_duckdb_row(
        data_dir,
        result_df,
        f"""
        SELECT avg(abs(ln(1 + predicted_seconds) - ln(1 + delay_seconds))),
               avg(abs(ln(1 + usual) - ln(1 + delay_seconds)))
        FROM result, (SELECT median(delay_seconds) AS usual FROM {delays_sql}
                      WHERE loaded_at < '2021-01-01')""",
    )
    assert model_error <= 0.75 * baseline_error
    assert read_evaluation_metrics(spark, tmp_path) == pytest.approx(
        (model_error, baseline_error), rel=1e-3
    )


def test_delay_model_trained_on_one_row_handles_unseen_categories(spark):
    timestamps = {"start_ts": at("2020-01-01"), "dispatch_ts": at("2020-01-01 00:01")}
    delays_df = with_delay(
        make_incidents(
            spark, timestamps, {**timestamps, "city": "Elsewhere", "crime_name1": "🚓"}
        )
    )
    predictions_df = delay.predict_delay(
        delays_df, delay.train_delay(delays_df.where("record_no = 1"))
    )
    assert [row[2] for row in collect_sorted(predictions_df)] == pytest.approx([60, 60])


def test_city_model_meets_accuracy_threshold(spark, data_dir, tmp_path):
    result_df = queries.learn_missing_city(spark, data_dir, folder=str(tmp_path))
    non_training_sql = f"""SELECT record_no, city FROM ({load_statement("located")})
        WHERE NOT (is_listed AND loaded_at < '2021-01-01')"""
    assert_matches_sql(result_df.drop("predicted_city"), non_training_sql, data_dir)
    accuracy, all_listed = query_duckdb_row(
        data_dir,
        result_df,
        """
        SELECT avg((predicted_city = city)::INT) FILTER (city IN (SELECT city FROM cities)),
               bool_and((predicted_city IN (SELECT city FROM cities)) IS TRUE)
        FROM result""",
    )
    assert accuracy >= 0.85 and all_listed
    assert read_evaluation_metrics(spark, tmp_path)[0] == pytest.approx(accuracy)


def test_city_model_trained_on_one_row_handles_extreme_coordinates(spark):
    city_map = city.train_city_map(
        make_incidents(spark, {"latitude": 39.0, "longitude": -77.0})
    )
    extreme_coordinates = [
        {"latitude": 90.0 * sign, "longitude": 180.0 * sign} for sign in (-1, 1)
    ]
    predictions_df = city.predict_city(
        make_incidents(spark, *extreme_coordinates), city_map
    )
    assert collect_sorted(predictions_df, "predicted_city") == [("Kelm",)] * 2


@pytest.mark.parametrize("folder, allowed", [("small_dir", 1.1), ("large_dir", 0.95)])
def test_district_forecast_error_is_bounded_relative_to_mean_baseline(
    spark, request, tmp_path, folder, allowed
):
    data_dir = request.getfixturevalue(folder)
    result_df = queries.forecast_district_counts(spark, data_dir, folder=str(tmp_path))
    labelled_sql = f"({load_statement('labelled')})"
    daily_means_sql = f"""(SELECT district, count(*) / 1096 AS mean FROM {labelled_sql}
        WHERE year(start_ts) BETWEEN 2018 AND 2020 GROUP BY district)"""
    expected_sql = f"""
        SELECT district, day, count(record_no) AS incidents
        FROM (SELECT district, DATE '2021-01-01' + unnest(range(365))::INT AS day FROM {daily_means_sql})
        LEFT JOIN (SELECT *, start_ts::DATE AS day FROM {labelled_sql}) USING (district, day)
        GROUP BY ALL"""
    assert_matches_sql(result_df.drop("forecast"), expected_sql, data_dir)
    model_error, baseline_error, min_forecast = query_duckdb_row(
        data_dir,
        result_df,
        f"""
        SELECT sum(abs(forecast - incidents)), sum(abs(mean - incidents)), min(forecast)
        FROM result JOIN {daily_means_sql} USING (district)""",
    )
    assert model_error <= allowed * baseline_error and min_forecast >= 0
    assert read_evaluation_metrics(spark, tmp_path) == pytest.approx(
        (model_error, baseline_error)
    )


def test_hotspot_forecast_beats_constant_baseline(spark, large_dir, tmp_path):
    result_df = queries.forecast_hotspots(spark, large_dir, folder=str(tmp_path))
    monthly_counts_sql = f"""(
        SELECT floor(latitude * 100)::BIGINT AS lat_cell,
               floor(longitude * 100)::BIGINT AS lon_cell, month, count(*) AS incidents
        FROM ({load_statement("located")}) GROUP BY ALL)"""
    training_cells_sql = f"""(SELECT lat_cell, lon_cell, count(*) / 36 AS share FROM {monthly_counts_sql}
        WHERE year(month) BETWEEN 2018 AND 2020 GROUP BY ALL)"""
    expected_sql = f"""
        SELECT lat_cell, lon_cell, month, coalesce(incidents, 0) AS incidents
        FROM (SELECT *, make_date(2021, unnest(range(1, 13)), 1) AS month FROM {training_cells_sql})
        LEFT JOIN {monthly_counts_sql} USING (lat_cell, lon_cell, month)"""
    assert_matches_sql(result_df.drop("risk"), expected_sql, large_dir)
    model_error, baseline_error, risks_in_range = query_duckdb_row(
        large_dir,
        result_df,
        f"""
        SELECT avg((risk - sign(incidents)) ** 2), avg((constant - sign(incidents)) ** 2),
               bool_and(risk BETWEEN 0 AND 1)
        FROM result, (SELECT avg(share) AS constant FROM {training_cells_sql})""",
    )
    assert model_error <= 0.85 * baseline_error and risks_in_range
    assert read_evaluation_metrics(spark, tmp_path) == pytest.approx(
        (model_error, baseline_error)
    )


def test_forecasts_do_not_leak_future_data(spark, small_dir):
    incidents_df, cities_df = read_tables(spark, small_dir, "crime_incidents", "cities")

    def collect_daily_forecast(df):
        forecast_df = forecasts.forecast_district_counts(df, cities_df)
        return collect_sorted(
            forecast_df.select("district", "day", F.round("forecast", 9))
        )

    def collect_risks_through_june(df):
        risks_df = forecasts.forecast_hotspots(df).where("month <= '2021-06-01'")
        return collect_sorted(risks_df.drop("incidents"))

    assert collect_daily_forecast(incidents_df) == collect_daily_forecast(
        incidents_df.where("year(start_ts) BETWEEN 2018 AND 2020")
    )
    assert collect_risks_through_june(incidents_df) == collect_risks_through_june(
        incidents_df.where("start_ts < '2021-06-01'")
    )


def test_injected_anomalies_score_high_with_correct_reason(spark, large_dir):
    incidents_df = read_table(spark, large_dir, "crime_incidents")
    typical_df = incidents_df.where(
        "city = 'Tarvel Springs' AND crime_name1 = 'Simple Assault'"
    ).dropna(subset=["latitude", "dispatch_ts", "end_ts"])
    base_record = typical_df.orderBy("record_no").first().asDict()
    start_ts = base_record["start_ts"]
    # Synthetic data entry errors, keyed by the expected anomaly reason.
    errors = {
        "position": {"latitude": 12.0},
        "premises": {"place": "Lighthouse"},
        "duration": {"end_ts": start_ts + timedelta(days=9_000)},
        "delay": {"dispatch_ts": start_ts - timedelta(days=300)},
        "offence": {"crime_name1": "Qwerty"},
    }
    injected_rows = [
        base_record | error | {"record_no": i}
        for i, error in enumerate([{}, *errors.values()])
    ]
    scores_pdf = (
        score_anomalies(incidents_df.union(make_incidents(spark, *injected_rows)))
        .toArrow()
        .to_pandas()
    )
    assert (
        len(scores_pdf)
        == scores_pdf.record_no.nunique()
        == incidents_df.count() + len(injected_rows)
    )

    scores_pdf["standing"] = scores_pdf.score.rank(pct=True)
    control, *anomalies = scores_pdf.nsmallest(
        len(injected_rows), "record_no"
    ).itertuples()
    assert [row.reason for row in anomalies] == list(errors)
    assert control.standing < 0.9 and all(row.standing > 0.95 for row in anomalies)
