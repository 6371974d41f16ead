"""Tests for language ID codewords and held-out accuracy. The toy languages are synthetic."""

import random
import zlib
from dataclasses import replace
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from blotter.errors import InputError
from blotter.llm import queries
from blotter.llm.language_id import build_codewords, fit_language_model
from blotter.llm.tables import read_corpus_table
from blotter.sources.tables import create_literal_df
from tests.llm.support import corpus, make_documents, with_conflicting_columns
from tests.support import collect_sorted

ALPHABETS = {
    "aa": "abcde",
    "bb": "defgh",
    "cc": "ghijk",
    "dd": "jklmn",
    "ee": "mnopq",
    "el": "αβγδε",
    "zh": "山水火木金",
}


def make_language_text(language, seed, num_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=4)) for _ in range(num_words)
    )


def labelled(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "lang STRING, text STRING")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, make_language_text(language, i))
        for language in ALPHABETS
        for i in range(30)
    ]
    return fit_language_model(
        labelled(spark, [*rows, (None, "abc"), ("xx", None), ("yy", "123")])
    )


@pytest.mark.parametrize(
    "languages, distance", [(2, 1), (3, 2), (4, 4), (5, 8), (7, 6), (60, 8)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = build_codewords(languages)
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) >= distance
    assert (abs(codewords.sum(axis=0)) < languages).all()


def test_corrects_single_bit_error(spark, model):
    held_out_df = corpus(
        spark, [make_language_text(language, 99) for language in ALPHABETS]
    )
    calibration = model.calibration.copy()
    calibration[0] *= -1
    for variant in (model, replace(model, calibration=calibration)):
        predictions = collect_sorted(
            variant.identify(held_out_df), "doc_id", "lang_pred", "ambiguous"
        )
        assert predictions == [
            (i, language, False) for i, language in enumerate(ALPHABETS)
        ]


def test_indistinguishable_languages_are_ambiguous(spark):
    ambiguous_model = fit_language_model(
        labelled(spark, [("b", "same text"), ("a", "same text")])
    )
    assert collect_sorted(ambiguous_model.identify(corpus(spark, ["same"]))) == [
        (0, "a", 0.5, True)
    ]


def test_handles_edge_case_rows(spark, model):
    greek = make_language_text("el", 1).upper()
    rows = [(None, greek), (1, None), (2, ""), (3, "12 !"), (4, greek), (4, greek)]
    predictions = collect_sorted(
        model.identify(
            make_documents(spark, [*rows, (5, make_language_text("aa", 1, 200_000))])
        )
    )
    assert [row[1] for row in predictions] == [
        "el",
        "und",
        "und",
        "und",
        "el",
        "el",
        "aa",
    ]
    assert (
        predictions[1] == (1, "und", 0, True)
        and predictions[0][1:] == predictions[4][1:]
    )
    assert model.identify(corpus(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0, True)), ([("aa", "a")], ("aa", 1, False))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(labelled(spark, rows))
    assert collect_sorted(model.identify(corpus(spark, ["abc"]))) == [(0, *expected)]


def test_rejects_high_cardinality_language_column(spark):
    with pytest.raises(InputError):
        fit_language_model(labelled(spark, [(str(i), "abc") for i in range(300)]))


def test_held_out_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = dict(collect_sorted(documents, "doc_id", "lang"))
    predictions = collect_sorted(queries.document_languages(spark, data_dir))
    assert [row[:2] for row in predictions] == [
        (i, zlib.crc32(b"%d" % i) % 4 == 2) for i in labels
    ]
    held_out = [row for row in predictions if row[1]]
    assert sum(labels[row[0]] == row[2] for row in held_out) > 0.97 * len(held_out)
    assert all(0 <= row[3] <= 1 for row in predictions)

    masked_df = documents.withColumn(
        "lang", F.expr(f"IF({queries.IS_HELD_OUT}, 'xx', lang)")
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_sorted(queries.document_languages(spark, str(tmp_path))) == predictions
    )
