"""A quality classifier: ordinal regression on graded ratings, with a cumulative logit link.

A linear model over hashed features scores each text, and ordered thresholds convert the score to
P(grade >= g) = sigmoid(score - threshold of g). Spark runs feature selection on a bounded sample of
rated documents. The model is fitted on the selected features and then applied to every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    Characters,
    to_list_array,
    mix,
    lengths_to_offsets,
    parent_indices,
    records,
    hash_spans,
    make_text_udf,
)
from blotter.llm.fitting import minimise, sigmoid
from blotter.sources.scratch import materialize, short_lived_scratch

FEATURE_BITS = 20

_STEM_LENGTHS = np.array([4, 5])
_REWEIGHTING_ITERATIONS = 4
_MAX_FEATURES = 500
_PSEUDO_COUNT = 20
# Fixed-point scale: values are summed as integers so that sums do not depend on row order.
_PARTS = 1 << 20


def extract_text_features(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a CSR feature matrix as row offsets, hashed feature indices and values.

    Features are case-folded words, their stems, token shapes (``Aa,``, ``A!!``) and a marker for
    consecutive repeated words. Each value is the square root of the occurrences per token. A text
    with no tokens has no features.
    """
    folded = Characters.of([text.casefold() for text in texts])
    starts, ends = folded.runs(folded.mapped(str.isalnum))
    word_rows = parent_indices(np.searchsorted(starts, folded.offsets))
    stemmed, stem = np.nonzero((ends - starts)[:, None] > _STEM_LENGTHS)
    spans = np.append(starts, starts[stemmed]), np.append(
        ends, starts[stemmed] + _STEM_LENGTHS[stem]
    )
    words, stems = np.split(hash_spans(folded.codes, *spans), [len(starts)])
    repeat_rows = word_rows[1:][(np.diff(words) == 0) & (np.diff(word_rows) == 0)]

    characters = Characters.of(texts)
    kinds = characters.mapped(_character_kind, np.uint32)
    run_starts = np.flatnonzero(
        np.append(True, (kinds[1:] != kinds[:-1]) | (kinds[1:] == ord(" ")))
    )
    shape_chars = Characters(
        kinds[run_starts], np.searchsorted(run_starts, characters.offsets)
    )
    shapes, shape_offsets = shape_chars.words(lambda kind: kind != " ")

    hashes = np.concatenate(
        [words, mix(stems), ~shapes, np.zeros(len(repeat_rows), np.uint64)]
    )
    rows = np.concatenate(
        [word_rows, word_rows[stemmed], parent_indices(shape_offsets), repeat_rows]
    )
    packed_keys = rows << FEATURE_BITS | (hashes >> (64 - FEATURE_BITS)).view(np.int64)
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    rows, features = np.divmod(packed_keys, 1 << FEATURE_BITS)
    values = np.sqrt(np.minimum(counts / np.diff(shape_offsets)[rows], 1))
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return offsets, features.astype(np.int32), values.astype(np.float32)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending ``grades``, thresholds for all but the lowest, feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def grade(
        self, documents: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for every row.

        ``tail_probability`` is P(grade >= ``min_grade``), and ``kept`` is true if it is at least
        ``min_probability``. Texts that are null or have no tokens get a null expected grade and
        probability 0. A model fitted without ratings returns null expected grades and keeps all
        other texts.
        """
        scored = documents.select("doc_id", self._judgement(min_grade).alias("judged"))
        meets_threshold = F.col("judged.tail_probability") >= min_probability
        return scored.select("doc_id", "judged.*", meets_threshold.alias("kept"))

    def select(
        self, documents: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that ``grade`` marks as ``kept``, preserving all input columns."""
        return documents.filter(
            self._judgement(min_grade).tail_probability >= min_probability
        )

    def _judgement(self, min_grade: int) -> Column:
        def predict(texts: pa.StringArray) -> pa.StructArray:
            offsets, features, values = extract_text_features(texts.to_pylist())
            is_blank = np.diff(offsets) == 0
            scores = np.bincount(
                parent_indices(offsets), self.weights[features] * values, len(texts)
            )
            tail_probs = sigmoid(scores[:, None] - [-np.inf, *self.thresholds, np.inf])
            expected = -np.diff(tail_probs)[:, : len(self.grades)] @ self.grades
            tail_prob = np.where(
                is_blank, 0, tail_probs[:, np.searchsorted(self.grades, min_grade)]
            )
            return records(
                expected_grade=pa.array(
                    expected, mask=is_blank | (len(self.grades) == 0)
                ),
                tail_probability=tail_prob,
            )

        return make_text_udf(predict, "expected_grade DOUBLE, tail_probability DOUBLE")(
            "text"
        )


def fit_ordinal_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    penalty: float = 0.03,
) -> OrdinalModel:
    """Fit an ordinal regression model on ``ratings``, which map ``doc_id`` to an integer ``grade``.

    At most ``max_examples`` documents are sampled by id hash. A document with several grades gets
    the lowest. Null ids, null grades and texts with no tokens are dropped, and examples are
    deduplicated. Only the features most strongly associated with the grade get a weight.
    ``penalty`` is the L2 regularisation strength.
    """
    with short_lived_scratch():
        examples = materialize(
            _sample_rated_documents(documents, ratings, max_examples)
        )
        scales = _initial_feature_scales(examples)
        sample = _select_features(examples, np.flatnonzero(scales))
    grades, ranks = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), weights)
    vectors = sample["features"].combine_chunks()
    rows = parent_indices(lengths_to_offsets(vectors.value_lengths().to_numpy()))
    features, values = (field.to_numpy() for field in vectors.flatten().flatten())

    # Iteratively reweighted ridge: deriving scales from the previous weights encourages sparsity.
    for _ in range(_REWEIGHTING_ITERATIONS):
        is_active = scales > 0.1
        active = np.flatnonzero(scales > 0.1)
        mask = is_active[features]
        rows = rows[mask]
        features = features[mask]
        values = values[mask]
        columns = np.searchsorted(active, features)
        scaled = values.astype(float) * scales[features]
        coefficients, thresholds = _fit_ridge(
            rows, columns, scaled, len(active), ranks, penalty
        )
        weights[:] = 0
        weights[active] = coefficients * scales[active]
        scales = np.sqrt(np.abs(weights))
    return OrdinalModel(grades, thresholds, weights)


def _character_kind(character: str) -> int:
    if character.isalpha():
        return ord("A" if character.isupper() else "a")
    return ord(
        "0" if character.isdigit() else " " if character.isspace() else character
    )


def _sample_rated_documents(
    documents: DataFrame, ratings: DataFrame, size: int
) -> DataFrame:
    def featurise(texts: pa.StringArray) -> pa.ListArray:
        offsets, features, values = extract_text_features(texts.to_pylist())
        return to_list_array(offsets, records(feature=features, value=values))

    grades = (
        ratings.groupBy("doc_id").agg(F.expr("bigint(min(grade)) AS grade")).dropna()
    )
    matched = grades.join(documents.select("doc_id").distinct(), "doc_id")
    sampled = F.broadcast(matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    features = make_text_udf(featurise, "ARRAY<STRUCT<feature: INT, value: FLOAT>>")(
        "text"
    )
    examples = (
        documents.select("doc_id", "text")
        .join(sampled, "doc_id")
        .select("grade", "text")
    )
    featurised = examples.distinct().select(
        F.xxhash64("text").alias("order"), "grade", features.alias("features")
    )
    return featurised.filter("size(features) > 0").orderBy("order", "grade").limit(size)


def _initial_feature_scales(examples: DataFrame) -> np.ndarray:
    """Return scales for the features whose variance is best explained by grade, and 0 for the rest.

    Scaling makes rare, low-magnitude features comparable with those frequent in every text.
    """
    n_examples = examples.count()
    fixed_point = f"ceil(value * {_PARTS})"
    by_grade = (
        examples.select("grade", F.inline("features"))
        .groupBy("feature", "grade")
        .agg(
            F.expr("count(*) AS sightings"),
            F.expr(f"sum({fixed_point}) AS total"),
            F.expr(f"sum({fixed_point} * {fixed_point}) AS squares"),
        )
    )
    # Safe to broadcast: the sample size bounds the number of grades.
    grade_counts = F.broadcast(examples.groupBy("grade").count())
    stats = (
        by_grade.join(grade_counts, "grade")
        .groupBy("feature")
        .agg(
            *(F.sum(name).alias(name) for name in ("sightings", "total", "squares")),
            F.expr("sum(bigint(pow(total, 2) / count)) AS of_grades"),
        )
    )
    mean_correction = f"pow(total, 2) / {n_examples}"
    # Pseudo-count smoothing stops a feature seen only twice from getting a perfect score.
    total_sum_squares = (
        f"squares - {mean_correction} + squares / sightings * {_PSEUDO_COUNT}"
    )
    score = F.expr(f"(of_grades - {mean_correction}) / ({total_sum_squares})")
    selected = (
        stats.filter("sightings > 1")
        .orderBy(score.desc(), "feature")
        .limit(_MAX_FEATURES)
    )
    scales = np.zeros(1 << FEATURE_BITS, np.float32)
    for feature, sum_squares in selected.select("feature", "squares").collect():
        scales[feature] = (sum_squares / _PARTS**2 / n_examples + 1e-4) ** -0.25
    return scales


def _select_features(examples: DataFrame, features: np.ndarray) -> pa.Table:
    """Collect the examples with only ``features``, bounding their size for any text length."""
    predicate = f"cell.feature IN ({', '.join(map(str, features)) or 'NULL'})"
    filtered = examples.withColumn(
        "features", F.expr(f"filter(features, cell -> {predicate})")
    )
    return filtered.toArrow().sort_by([("order", "ascending"), ("grade", "ascending")])


def _fit_ridge(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    n_features: int,
    ranks: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit L2-regularised weights and ordinal thresholds to predict ``ranks`` from a COO matrix."""
    n_thresholds = ranks.max()

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        # Each threshold is the previous one plus a positive gap, which keeps them ordered.
        return np.cumsum(
            [params[n_features], *np.logaddexp(0, params[n_features + 1 :]) + 1e-6]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        scores = np.bincount(rows, weights[columns] * values, len(ranks))
        edges = np.array([-np.inf, *compute_thresholds(params), np.inf])
        above = scores - edges[ranks]
        below = edges[ranks + 1] - scores
        # P(rank) = sigmoid(above) * sigmoid(below) * (1 - exp(-gap between the two thresholds))
        gap_term = -np.expm1(-np.diff(edges))[ranks]
        loss = np.sum(
            np.logaddexp(0, -above) + np.logaddexp(0, -below) - np.log(gap_term)
        )
        d_lower = sigmoid(-above) + 1 / gap_term - 1
        d_upper = -sigmoid(-below) - 1 / gap_term + 1
        d_weights = np.bincount(
            columns, -(d_lower + d_upper)[rows] * values, n_features
        )
        d_edges = np.bincount(ranks, d_lower)[1:] + np.bincount(ranks, d_upper)[:-1]
        d_gaps = np.cumsum(d_edges[::-1])[::-1] * [
            1,
            *sigmoid(params[n_features + 1 :]),
        ]
        gradient = np.concatenate([d_weights + penalty * weights, d_gaps])
        return loss + penalty / 2 * (weights @ weights), gradient

    solution = minimise(objective, np.zeros(n_features + n_thresholds), tolerance=1e-4)
    return solution[:n_features], compute_thresholds(solution)
