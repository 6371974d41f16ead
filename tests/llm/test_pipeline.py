"""Test that each pipeline stage takes effect end to end and handles edge-case rows."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import pieces
from blotter.llm.piece_model import load_piece_model
from blotter.llm.tables import (
    PIECE_MODEL_FILE,
    read_corpus_table,
    read_ratings,
    resolve_tokenizer_path,
)
from blotter.sources.scratch import materialize
from tests.llm.support import corpus, make_sentence, make_documents
from tests.support import collect_sorted

# Fake credential for testing.
SECRET = "password=madeup123"


def test_filters_or_redacts_injected_cases_and_keeps_clean_documents(
    spark, data_dir, tmp_path
):
    documents, benchmark_df = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    benchmark_text = benchmark_df.first().text
    clean_df = documents.join(
        read_ratings(spark, data_dir).filter("grade = 2"), "doc_id"
    )
    sentences = [
        sentence
        for _, text in collect_sorted(clean_df, "doc_id", "text")
        for sentence in text.split(". ")
    ]
    sentences = [s for s in dict.fromkeys(sentences) if re.sub("[ ,]", "", s).isalpha()]
    a, b, c = (". ".join(sentences[i::97][:40]) + "." for i in range(3))
    duplicates = [a, a, f"{a} The end."]
    low_quality_text = "!! ".join(c.upper().split())
    texts = [
        *duplicates,
        f"{b} {benchmark_text}",
        f"{c} {SECRET}",
        low_quality_text,
        None,
    ]
    injected_df = make_documents(spark, enumerate(texts, start=10_000))
    documents.unionByName(injected_df, True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for name in ("labels", "benchmark"):
        read_corpus_table(spark, data_dir, name).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    texts = dict(
        pieces.decode(
            encoded_df, load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE))
        ).collect()
    )
    assert {i: text for i, text in texts.items() if i >= 10_000} == {
        10_000: a,
        10_004: f"{c} [SECRET]",
    }
    assert len(set(texts.values())) == len(texts) > 0.55 * documents.count()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_corpus(spark, small_dir, name, stage):
    rows = [
        (None, make_sentence(1)),
        (-1, None),
        (-2, ""),
        *[(-3, SECRET)] * 2,
        (-4, make_sentence(2, 50_000)),
    ]
    documents = make_documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    result_df = materialize(stage(spark, documents, small_dir))
    assert result_df.count() == {"quality_classifier": 4, "near_dedup": 4}.get(name, 6)
    assert name == "sentencepiece" or result_df.dtypes == documents.dtypes
    assert (
        name == "sentencepiece"
        or result_df.filter("NOT n_chars <=> length(text)").isEmpty()
    )
    assert stage(spark, corpus(spark, []), small_dir).isEmpty()
