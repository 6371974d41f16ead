"""Language identification with error-correcting output codes.

Each language is assigned a codeword. For each bit, a binary naive Bayes classifier over character
n-grams separates the languages coded +1 from the rest, giving one margin per text and bit.
Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) selects the nearest codeword, weighting
each bit by its classifier's accuracy on that language.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.errors import InputError
from blotter.llm.arrays import (
    Characters,
    hash_ngrams,
    to_list_array,
    map_chunks,
    records,
    make_text_udf,
)
from blotter.llm.fitting import minimise, sigmoid
from blotter.operators.ranking import top_per_group

UNDETERMINED = "und"
GRAM_SIZES = (1, 2, 3, 4)
GRAM_BITS = 17
MAX_LANGUAGES = 200

# Slot 0 collects n-grams that cross a text boundary and has zero weight.
_NULL_GRAM_SLOT = 0
_SMOOTHING = 1e-7
_COUNTING_CHUNK_BYTES = 4 << 20


def build_codewords(num_languages: int) -> np.ndarray:
    """Build the code matrix, with one row of -1 and +1 values per language.

    Up to five languages use an exhaustive code, with one bit per binary split. Larger sets use the
    best-separated of several random codes, each about ``5 * log2(num_languages)`` bits long.
    """
    if num_languages <= 5:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(num_languages)
    num_bits = math.ceil(5 * math.log2(num_languages))
    balanced_code = np.tile(np.resize([1, -1], (num_languages, 1)), num_bits)
    candidates = [rng.permuted(balanced_code, axis=0) for _ in range(200)]
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier with a ``code`` matrix for ``languages`` and one classifier per bit.

    ``gram_weights`` holds the n-gram log odds, ``calibration`` the slope and offset that convert
    their sum to a margin, and ``trust`` the decoding weight for each language and bit.
    """

    languages: list[str]
    code: np.ndarray
    gram_weights: np.ndarray
    calibration: np.ndarray
    trust: np.ndarray

    def identify(self, documents: DataFrame, min_score_gap: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` for each input row.

        Duplicate rows are preserved. Scores sum to 1 across languages, and a text is ambiguous if
        the top two differ by less than ``min_score_gap``. Ties go to the first language by name.
        Texts that are null or contain no letters are labelled ``und``, scored 0 and marked
        ambiguous, as are all texts if the model has no languages.
        """

        def decode(texts: pa.StringArray) -> pa.StructArray:
            features, has_letter = self.evidence(texts.to_pylist())
            margins = (features * self.calibration).sum(axis=2)
            distances = np.full((len(texts), len(self.languages) + 2), np.inf)
            for i, (codeword, bit_weights) in enumerate(zip(self.code, self.trust)):
                distances[:, i] = np.logaddexp(0, -margins * codeword) @ bit_weights
            is_classifiable = has_letter & bool(self.languages)
            distances[~is_classifiable, len(self.languages)] = -1
            scores = np.sort(np.exp(distances.min(axis=1, keepdims=True) - distances))
            best, second = scores[:, [-1, -2]].T / scores.sum(axis=1) * is_classifiable
            labels = pa.array([*self.languages, UNDETERMINED]).take(
                distances.argmin(axis=1)
            )
            ambiguous = ~is_classifiable | (best - second < min_score_gap)
            return records(lang_pred=labels, score=best, ambiguous=ambiguous)

        prediction = make_text_udf(
            decode, "lang_pred STRING, score DOUBLE, ambiguous BOOLEAN"
        )("text")
        return documents.select("doc_id", prediction.alias("found")).select(
            "doc_id", "found.*"
        )

    def evidence(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the two margin features per text and bit, and a mask of texts containing letters.

        Overlapping n-grams are not independent, so the features are scaled to grow only with the
        square root of the text length.
        """
        letters = _extract_letters(texts)
        log_odds = np.zeros((len(self.gram_weights), len(texts)))
        for slots in _gram_slots(letters):
            for total, weights in zip(log_odds, self.gram_weights):
                total += np.add.reduceat(weights.take(slots), letters.offsets[:-1])
        sqrt_lengths = np.sqrt(np.diff(letters.offsets))
        features = np.stack(
            np.broadcast_arrays(log_odds / sqrt_lengths, sqrt_lengths)
        ).T
        return features, np.array([any(map(str.isalpha, text)) for text in texts], bool)


def fit_language_model(
    labelled: DataFrame, calibration_rows: int = 1_000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    N-grams from every text are counted in a fixed-size hash table per language. The calibration
    and decoding weights are fitted on at most ``calibration_rows`` texts per language.
    """
    examples = labelled.select("lang", "text").filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    row_counts = dict(
        examples.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise InputError(f"A model tells at most {MAX_LANGUAGES} languages apart.")
    languages = sorted(row_counts)
    code = build_codewords(len(row_counts))
    frequencies = _gram_frequencies(examples, languages)
    pos_freqs, neg_freqs = (
        (mask / mask.sum(axis=0)).T @ frequencies for mask in (code > 0, code < 0)
    )
    weights = np.log((pos_freqs + _SMOOTHING) / (neg_freqs + _SMOOTHING)).astype(
        np.float32
    )
    initial_calibration = np.zeros((len(weights), 2))
    model = LanguageModel(
        languages, code, weights, initial_calibration, trust=np.ones(code.shape)
    )
    return (
        _calibrate(model, examples, row_counts, calibration_rows)
        if len(weights)
        else model
    )


def _calibrate(
    model: LanguageModel, examples: DataFrame, row_counts: dict, sample_size: int
) -> LanguageModel:
    def extract_features(texts: pa.StringArray) -> pa.ListArray:
        features = model.evidence(texts.to_pylist())[0]
        return to_list_array(
            np.arange(len(texts) + 1) * features[0].size, features.ravel()
        )

    features_df = _downsample_by_language(examples, row_counts, sample_size).select(
        "lang",
        "draw",
        make_text_udf(extract_features, "ARRAY<DOUBLE>")("text").alias("evidence"),
    )
    sample = top_per_group(features_df, ["lang"], "draw", sample_size).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("draw", "ascending")])
    lang_indices = pc.index_in(sample["lang"], pa.array(model.languages)).to_numpy()
    features = pc.list_flatten(sample["evidence"]).to_numpy()
    signed_features = (
        features.reshape(-1, *model.calibration.shape)
        * model.code[lang_indices, :, None]
    )

    calibration = np.array(
        [_fit_margin(bit_features) for bit_features in signed_features.swapaxes(0, 1)]
    )
    num_correct = np.ones(model.code.shape)
    np.add.at(
        num_correct, lang_indices, (signed_features * calibration).sum(axis=2) > 0
    )
    return replace(
        model,
        calibration=calibration,
        trust=num_correct / num_correct.mean(axis=1)[:, None],
    )


def _extract_letters(texts: Sequence[str]) -> Characters:
    """Keep lowercased letters and combining marks, collapsing runs of other characters to a space."""
    characters = Characters.of([text.lower() for text in texts])
    is_letter = characters.mapped(
        lambda character: unicodedata.category(character)[0] in "LM"
    )
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[characters.offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    codes = np.where(is_letter, characters.codes, ord(" "))[keep_indices]
    return Characters(codes, np.searchsorted(keep_indices, characters.offsets))


def _gram_slots(letters: Characters) -> Iterator[np.ndarray]:
    """For each n-gram size, yield the hash slots of the n-grams starting at each character."""
    for size in GRAM_SIZES:
        hashes = hash_ngrams(np.pad(letters.codes, (0, size - 1)), size)
        slots = (hashes >> (64 - GRAM_BITS)).view(np.int64)
        for offset_from_end in range(1, size):
            slots[np.maximum(letters.offsets[1:] - offset_from_end, 0)] = (
                _NULL_GRAM_SLOT
            )
        yield slots


def _gram_frequencies(examples: DataFrame, languages: list[str]) -> np.ndarray:
    """Return each language's relative n-gram frequency per hash slot."""

    def count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        cell_counts = []
        for language in batch["lang"].unique().to_pylist():
            letters = _extract_letters(
                batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
            )
            counts = sum(
                np.bincount(s, minlength=1 << GRAM_BITS) for s in _gram_slots(letters)
            )
            counts[_NULL_GRAM_SLOT] = 0
            slots = np.flatnonzero(counts)
            cell_counts.append(
                [languages.index(language) << GRAM_BITS | slots, counts[slots]]
            )
        return pa.record_batch(list(np.hstack(cell_counts)), ["cell", "grams"])

    partial_counts = map_chunks(
        examples, count_ngrams, "cell BIGINT, grams BIGINT", _COUNTING_CHUNK_BYTES
    )
    totals = partial_counts.groupBy("cell").agg(F.expr("sum(grams) AS grams")).toArrow()
    frequencies = np.zeros((len(languages), 1 << GRAM_BITS), np.float32)
    frequencies.flat[totals["cell"].to_numpy()] = totals["grams"].to_numpy()
    return frequencies / frequencies.sum(axis=1, keepdims=True)


def _downsample_by_language(
    examples: DataFrame, row_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample about ``2 * sample_size`` texts per language, taking the lowest hash-based ``draw``."""
    fractions = F.map_from_arrays(
        F.lit(list(row_counts)),
        F.lit([2 * sample_size / n for n in row_counts.values()]),
    )
    hashed = examples.withColumn("draw", F.expr("xxhash64(text) / pow(2, 64) + 0.5"))
    return hashed.filter(F.col("draw") <= fractions[F.col("lang")])


def _fit_margin(signed_features: np.ndarray) -> np.ndarray:
    """Fit a two-feature logistic regression, L2-regularised towards the uncalibrated log odds."""
    prior = np.array([1.0, 0.0])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = signed_features @ params
        delta = params - prior
        loss = np.logaddexp(0, -margins).sum() + delta @ delta / 2
        return loss, delta - sigmoid(-margins) @ signed_features

    return minimise(objective, prior)
