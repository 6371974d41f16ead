"""Tests for line rules on handwritten examples, and for text metrics against reference SQL."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from blotter.llm import queries
from blotter.llm.line_rules import LineRules, clean_lines
from blotter.llm.statements import TEXT_METRICS_SQL
from blotter.llm.tables import read_corpus_table
from tests.llm.support import by_id, corpus, make_sentence, make_documents
from tests.support import assert_same_rows, get_physical_plan, collect_sorted

# All of these lines are synthetic test data.
LINES = {
    "The ferry left at noon.": None,
    'She said: "Is it 5% or more?"': None,
    "It rained. Then the text was cut": None,
    "雨が降った。": None,
    "Pipes join commands, as in ls | wc.": None,
    make_sentence(1) + " All rights reserved.": None,
    "Home | News | Sport | Weather": "navigation",
    "Home > Boats > Ferries.": "navigation",
    "» Read more": "navigation",
    "Copyright 2020. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "cheap ferry tickets best price": "punctuation",
    "BUY!! NOW!! OR!! NEVER!!": "punctuation",
    "very### cheap$$$ tickets.": "punctuation",
}


def assert_measures_match_sql(result_df, documents):
    connection = duckdb.connect()
    connection.register("documents", documents.select("doc_id", "text").toArrow())
    expected = pa.table(connection.sql(TEXT_METRICS_SQL))
    assert_same_rows(result_df.select(expected.column_names).toArrow(), expected)


def test_reports_first_violated_rule_per_line(spark):
    violations_df = corpus(spark, LINES).select(
        "text", LineRules().broken_by(F.col("text"))
    )
    assert dict(violations_df.collect()) == LINES


def test_drops_failing_lines_and_rejects_heavily_filtered_documents(spark):
    menu = "Home | News | Sport"
    body = make_sentence(2)
    actual = by_id(
        clean_lines(
            corpus(
                spark,
                [
                    f"{menu}\n{body}\n \n{make_sentence(3)}\nAll rights reserved.",
                    f"{body}\n{make_sentence(4).rstrip('.')}",
                    make_sentence(5, 49),
                    make_sentence(5, 50),
                ],
            )
        )
    )
    assert actual[0].clean_text == f"{body}\n{make_sentence(3)}"
    assert (actual[0].n_navigation_lines, actual[0].n_boilerplate_lines) == (1, 1)
    assert (actual[1].lost_share, actual[1].n_punctuation_lines) == (479 / 959, 1)
    assert [actual[i].kept for i in range(4)] == [True, False, False, True]
    assert [actual[i].base_failed for i in range(4)] == [False, False, True, False]


def test_metrics_match_sql_on_edge_case_texts(spark):
    rng = random.Random(0)
    chars = ["a", "b", "𝄞", "#", " ", " ", "\n", "\t", "\r", "\x0b", "\xa0", "\x1c"]
    texts = ["".join(rng.choices(chars, k=rng.randrange(150))) for _ in range(300)]
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        "x" * 500_000,
        make_sentence(6, 100_000),
        "so on " * 100_000,
    ]
    assert_measures_match_sql(clean_lines(corpus(spark, texts)), corpus(spark, texts))


def test_handles_nulls_duplicates_and_empty_input(spark):
    result_df = clean_lines(
        make_documents(
            spark, [(None, None), (1, make_sentence(7)), (1, make_sentence(7))]
        )
    )
    assert collect_sorted(result_df, "doc_id", "n_words", "kept") == [
        (None, 0, False),
        *[(1, 60, True)] * 2,
    ]
    assert clean_lines(corpus(spark, [])).isEmpty()


def test_line_quality_on_sample_corpus(spark, data_dir):
    result_df = queries.line_quality(spark, data_dir)
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "Python" not in get_physical_plan(result_df)
    assert_measures_match_sql(
        result_df, read_corpus_table(spark, data_dir, "documents")
    )
    labels = read_corpus_table(spark, data_dir, "labels")
    labelled_df = result_df.filter("n_words >= 50").join(labels, "doc_id")
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98
