"""Test the ordinal quality model on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import queries
from blotter.llm.quality import fit_ordinal_model
from blotter.llm.tables import CLEAN_GRADE, read_corpus_table, read_ratings
from blotter.sources.tables import create_literal_df
from tests.llm.support import corpus, make_sentence, make_documents, words
from tests.support import collect_sorted

GRADES = (1, 2, 3, 5)


def make_ratings(spark, rows):
    return create_literal_df(spark, list(rows), "doc_id BIGINT, grade INT")


def make_graded_text(seed, grade):
    """Generate synthetic text with more "fine" and fewer "spam" tokens at higher grades."""
    positive_count = 5 * GRADES.index(grade) + 1
    tokens = (
        words(seed, 30) + ["fine"] * positive_count + ["spam"] * (17 - positive_count)
    )
    random.Random(seed).shuffle(tokens)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    grades = GRADES * 50
    documents = corpus(
        spark, [None, *(make_graded_text(i, g) for i, g in enumerate(grades))]
    )
    edge_case_ratings = [(0, 5), (None, 1), (1, None), (1, 5), (999, 9)]
    return fit_ordinal_model(
        documents,
        make_ratings(spark, [*enumerate(grades, start=1), *edge_case_ratings]),
    )


def test_learns_ordered_thresholds_and_predicts_grades(spark, model):
    assert (
        model.grades.tolist() == list(GRADES) and (np.diff(model.thresholds) > 0).all()
    )
    held_out_df = corpus(
        spark, [make_graded_text(1_000 + grade, grade) for grade in GRADES]
    )
    predictions = collect_sorted(model.grade(held_out_df, min_grade=3))
    assert [row[1] for row in predictions] == pytest.approx(GRADES, abs=0.2)
    assert [row[3] for row in predictions] == [False, False, True, True]


def test_edge_case_rows(spark, model):
    good_text = make_graded_text(2_000, 5)
    rows = [
        (None, good_text),
        (1, None),
        (2, " "),
        (3, good_text),
        (3, good_text),
        (4, f"{good_text} " * 10_000),
    ]
    documents = make_documents(spark, rows)
    predictions = collect_sorted(model.grade(documents, 3))
    assert predictions[1:3] == [(1, None, 0, False), (2, None, 0, False)]
    filtered_df = model.select(documents, 3)
    assert filtered_df.columns == documents.columns
    assert collect_sorted(filtered_df, "doc_id") == [(None,), (3,), (3,), (4,)]
    assert model.grade(corpus(spark, []), 3).isEmpty()


@pytest.mark.parametrize(
    "rated, expected",
    [
        ([], (0, None, 1, True)),
        ([(0, 2)], (0, 2, 1, True)),
        ([(0, 1)], (0, 1, 0, False)),
    ],
)
def test_fewer_than_two_grades(spark, rated, expected):
    documents = corpus(spark, [make_sentence(1)])
    model = fit_ordinal_model(documents, make_ratings(spark, rated))
    assert collect_sorted(model.grade(documents, 2)) == [expected]


def test_fit_is_independent_of_partitioning(spark, data_dir):
    documents = read_corpus_table(spark, data_dir, "documents")
    ratings = read_ratings(spark, data_dir)
    baseline, repartitioned = (
        fit_ordinal_model(df, ratings, 300)
        for df in (documents, documents.repartition(5))
    )
    assert np.array_equal(baseline.weights, repartitioned.weights)


def test_held_out_accuracy_on_sample_corpus(spark, large_dir):
    documents = read_corpus_table(spark, large_dir, "documents")
    ratings = read_ratings(spark, large_dir)
    model = fit_ordinal_model(documents, ratings.filter("doc_id % 4 > 0"))
    predictions_df = model.grade(documents.filter("doc_id % 4 = 0"), CLEAN_GRADE).join(
        ratings, "doc_id"
    )
    keep_rates = dict(
        predictions_df.groupBy("grade").agg(F.expr("avg(int(kept))")).collect()
    )
    assert keep_rates[0] < 0.02 and keep_rates[1] < 0.1 and keep_rates[2] > 0.99


def test_model_trained_on_few_ratings_filters_most_toxic_documents(spark, large_dir):
    documents = read_corpus_table(spark, large_dir, "documents")
    ratings = read_ratings(spark, large_dir)
    model = fit_ordinal_model(documents, ratings.filter("doc_id % 10 = 0"))
    predictions_df = model.grade(documents.filter("doc_id % 10 > 0"), CLEAN_GRADE).join(
        ratings, "doc_id"
    )
    keep_rates = dict(
        predictions_df.groupBy("grade").agg(F.expr("avg(int(kept))")).collect()
    )
    assert keep_rates[0] < 0.02 and keep_rates[1] < 0.2 and keep_rates[2] > 0.99


def test_every_document_is_graded(spark, small_dir):
    predictions_df = queries.quality_grades(spark, small_dir)
    assert collect_sorted(
        predictions_df.filter("expected_grade BETWEEN 0 AND 2"), "doc_id"
    ) == (collect_sorted(read_corpus_table(spark, small_dir, "documents"), "doc_id"))
