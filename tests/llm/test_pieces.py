"""Test the Viterbi encoder against SentencePiece, a brute-force search and round-trip decoding."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from blotter.errors import InputError
from blotter.llm import pieces, queries
from blotter.llm.piece_model import load_piece_model
from blotter.llm.tables import (
    PIECE_MODEL_FILE,
    read_corpus_table,
    resolve_tokenizer_path,
)
from blotter.sources.tables import create_literal_df
from tests.llm.support import corpus, make_sentence, make_documents
from tests.support import collect_sorted

TEXTS = st.lists(st.text() | st.text("aeinrst  .=\r\n▁é梦𝄞", max_size=60), max_size=8)


@pytest.fixture(scope="module")
def model():
    return load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )


@settings(deadline=None, max_examples=200)
@given(TEXTS, TEXTS)
def test_token_ids_match_sentencepiece(model, library, first_batch, second_batch):
    encoder = pieces.Encoder(model)
    for texts in (first_batch, second_batch):
        assert encoder.encode(texts).to_pylist() == [
            library.encode(text) for text in texts
        ]


def test_concatenated_pieces_match_sentencepiece(model, library):
    texts = [
        library.id_to_piece(i) + library.id_to_piece(32_258 - i)
        for i in range(259, 32_000)
    ]
    assert pieces.Encoder(model).encode(texts).to_pylist() == library.encode(texts)


def test_score_based_segmentation_is_optimal(library):
    scores = {
        library.id_to_piece(i): library.get_score(i) for i in range(259, len(library))
    }

    def compute_best_score(text):
        prefixes = (text[:end] for end in range(1, len(text) + 1))
        return max(
            (
                scores[p] + compute_best_score(text[len(p) :])
                for p in prefixes
                if p in scores
            ),
            default=0,
        )

    texts = ["unbelievable", "Thtionwher", "a", "éauxpa", "aaaaaaaaaa", "for it"]
    encoder = pieces.Encoder(
        load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE), by_scores=True)
    )
    for text, ids in zip(texts, encoder.encode(texts).to_pylist()):
        assert library.decode(ids) == text
        assert sum(map(library.get_score, ids)) == compute_best_score(
            "▁" + text.replace(" ", "▁")
        )


def test_word_cache_eviction_does_not_change_token_ids(model, library, monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED_IDS", 300)
    encoder = pieces.Encoder(model)
    for seed in (1, 2, 1, 3, 2):
        assert encoder.encode([make_sentence(seed)]).to_pylist() == library.encode(
            [make_sentence(seed)]
        )


@pytest.mark.parametrize("by_scores", [False, True])
def test_per_word_encoding_matches_batched_encoding(by_scores, monkeypatch):
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE), by_scores)
    rng = random.Random(0)
    alphabets = [
        "a",
        "ACGT",
        "-",
        "-= ",
        "aeinrst",
        "é梦𝄞e",
        ["inter", "nation", "al", "ly"],
    ]
    texts = [
        "".join(rng.choices(a, k=n)) for a in alphabets for n in (1, 6, 7, 8, 50, 400)
    ]
    monkeypatch.setattr(pieces, "_FEW_WORDS", 0)
    batched_ids = pieces.Encoder(model).encode(texts)
    for name, value in {"_FEW_WORDS": 10_000, "_LONG_WORD": 0, "_STRETCH": 7}.items():
        monkeypatch.setattr(pieces, name, value)
    assert pieces.Encoder(model).encode(texts) == batched_ids


def test_very_long_words(model, library):
    texts = [
        "a" * 1_000_001,
        "".join(random.Random(0).choices("ACGT", k=200_000)),
        "=" * 50_003,
    ]
    assert pieces.Encoder(model).encode(texts).to_pylist() == library.encode(texts)


def test_edge_case_rows(spark, model, library):
    texts = [
        None,
        "",
        " ",
        "a▁b",
        "\0\ud7ff",
        "a" * 20_000,
        " " * 1_000,
        make_sentence(1, 300_000),
    ]
    rows = [(None, "no id"), (0, None), *enumerate(texts)]
    actual = pieces.encode(make_documents(spark, rows), model).collect()
    assert [tuple(row) for row in actual] == [
        (doc_id, len(ids := library.encode(text or "")), ids, text != "a▁b")
        for doc_id, text in rows
    ]
    assert pieces.encode(corpus(spark, []), model).isEmpty()


def test_decodes_edge_case_token_ids(spark, model, library):
    cases = [None, [], [1, *library.encode("Hi"), 2], [3 + 0xFF], [500, None]]
    encoded_df = create_literal_df(
        spark, list(enumerate(cases)), "doc_id BIGINT, token_ids ARRAY<INT>"
    )
    assert [text for _, text in collect_sorted(pieces.decode(encoded_df, model))] == [
        None,
        "",
        "Hi",
        "�",
        None,
    ]


def test_rejects_model_with_lossy_normalisation(tmp_path):
    # The appended bytes define a normaliser that collapses consecutive spaces.
    (tmp_path / "lossy").write_bytes(
        resolve_tokenizer_path(PIECE_MODEL_FILE).read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(InputError):
        load_piece_model(tmp_path / "lossy")


def test_sample_corpus_matches_sentencepiece_and_round_trips(
    spark, data_dir, model, library
):
    documents = collect_sorted(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    encoded_df = queries.piece_encoding(spark, data_dir)
    actual = dict(
        encoded_df.filter("round_trip").select("doc_id", "token_ids").collect()
    )
    assert actual == {doc_id: library.encode(text) for doc_id, text in documents}
    assert collect_sorted(pieces.decode(encoded_df, model)) == documents
