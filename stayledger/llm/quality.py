"""A quality classifier trained on graded ratings using ordinal regression over hashed text features.

The features are words, word prefixes, symbol sequences and word shapes (length, capitalisation, and whether the word
is a third consecutive occurrence). Each value is the square root of the relative term frequency, which limits the
effect of document length. Binary word presence is also a feature, so that long texts cannot dilute a toxic word.
Spark selects the features that vary most with the grade; only these are fitted, on a bounded sample (see ``ordinal``).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.sql import with_columns, aliased_columns
from stayledger.llm.batches import with_batch_columns, to_list_array, count_distinct
from stayledger.llm.ordinal import SparseRows, fit_cumulative_link, sigmoid
from stayledger.llm.words import (
    ALPHANUMERIC,
    Words,
    byte_class,
    concatenate,
    hash_spans,
    mix64,
)
from stayledger.sinks.scratch import releasing_stages, stage

JUNK, TOXIC, CLEAN = 0, 1, 2

MAX_EXAMPLES = 20_000
MAX_FEATURES = 1_500
RIDGE = 0.1

_HASH_BITS = 23
# Flag bit that distinguishes a word's presence feature from its term frequency feature.
_PRESENCE = 1
_PREFIX_BYTES = (4, 5)
_SYMBOLS = byte_class(rb"[^0-9A-Za-z\x80-\xFF\x20\x09-\x0D]")


@dataclass(frozen=True)
class QualityModel:
    """``P(grade > grades[k]) = sigmoid(score - thresholds[k])``, where score is the weighted sum of feature values."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``grade`` (junk, toxic or clean) derived from binary ``quality`` and ``toxic`` labels.

    Junk takes precedence over toxic. The grade is null if a label it depends on is null.
    """
    toxicity_sql = f"CASE toxic WHEN 1 THEN {TOXIC} WHEN 0 THEN {CLEAN} END"
    return labels.selectExpr(
        "doc_id",
        f"CASE quality WHEN 0 THEN {JUNK} WHEN 1 THEN {toxicity_sql} END AS grade",
    )


@releasing_stages()
def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    ridge: float = RIDGE,
) -> QualityModel:
    """Fit a model on each document's full ``text`` and its integer ``grade`` in ``ratings``, joined on ``doc_id``.

    The training sample is the ``max_examples`` rated documents with the smallest id hashes, which bounds the feature
    matrix at ``max_examples * max_features`` values. Null ids, grades and texts are ignored. Identical texts are
    deduplicated, and multiple ratings resolve to the lowest. Fewer than two distinct grades give a model with no weights.
    """
    grades_df = (
        ratings.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(*aliased_columns(grade="int(min(grade))"))
    )
    matched_df = grades_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample_df = matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    rated_df = (
        docs.select("doc_id", "text")
        .where("text != ''")
        .join(F.broadcast(sample_df), "doc_id")
    )
    deduplicated_df = rated_df.groupBy("text").agg(
        *aliased_columns(example="min(doc_id)", grade="min(grade)")
    )
    features_df = with_batch_columns(
        deduplicated_df,
        _extract_feature_lists,
        "features array<struct<feature: int, value: float>>",
    )
    examples_df = stage(features_df.drop("text"))

    grade_counts = dict(sorted(examples_df.groupBy("grade").count().collect()))
    grades = np.array(list(grade_counts), np.int64)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.empty(0, np.int64), np.empty(0))
    features, scales = _select_features(examples_df, grade_counts, max_features)

    filter_sql = f"filter(features, entry -> entry.feature IN ({', '.join(map(str, [-1, *features]))}))"
    training_df = with_columns(examples_df, features=filter_sql).select(
        "example", "grade", "features.feature", "features.value"
    )
    table = training_df.orderBy(*training_df.columns).limit(max_examples).toArrow()
    grades, levels = np.unique(table["grade"], return_inverse=True)
    weights, thresholds = fit_cumulative_link(
        _build_feature_matrix(table, features, scales), levels, ridge
    )
    return QualityModel(grades, thresholds, features, weights * scales)


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: int = CLEAN, min_tail: float = 0.5
) -> DataFrame:
    """Score the full text, adding ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and ``keep``.

    ``keep`` is true when the probability is at least ``min_tail``. A null, empty or blank text gets the lowest grade
    and a probability of 0. A model fitted on no examples returns nulls and keeps every row. Rows are processed
    independently, and existing columns with these names are overwritten. Empty input produces empty output.
    """

    def grade_batch(texts: pa.Array) -> tuple:
        if not len(model.grades):
            return [None] * len(texts), [None] * len(texts), [True] * len(texts)
        feature_mask = np.zeros(1 << _HASH_BITS, bool)
        feature_mask[model.features] = True
        text_idx, features, values, token_counts = _extract_features(
            texts, feature_mask
        )
        scores = np.bincount(
            text_idx,
            values * model.weights[np.searchsorted(model.features, features)],
            len(texts),
        )
        prob_above = sigmoid(
            np.where(token_counts > 0, scores, -np.inf)[:, None] - model.thresholds
        )
        prob_at_least = np.column_stack(
            [token_counts > 0, prob_above, np.zeros(len(texts))]
        )
        tail_prob = prob_at_least[:, np.searchsorted(model.grades, min_grade)]
        return (
            model.grades[0] + prob_above @ np.diff(model.grades),
            tail_prob,
            tail_prob >= min_tail,
        )

    return with_batch_columns(
        docs,
        grade_batch,
        "expected_grade double, tail_probability double, keep boolean",
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_grade: int = CLEAN, min_tail: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`grade_documents` marks ``keep``, preserving the input schema."""
    graded_df = grade_documents(
        docs.selectExpr("struct(*) AS original", "text"), model, min_grade, min_tail
    )
    return graded_df.where("keep").select("original.*")


def _select_features(
    examples_df: DataFrame, grade_counts: dict[int, int], max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by fraction of variance explained by the grade, along with their scale factors.

    The scaling reduces the effective ridge penalty on the most informative features.
    """
    n_examples = sum(grade_counts.values())
    grade_count_sql = f"map({', '.join(f'{grade}, {count}' for grade, count in grade_counts.items())})[grade]"
    # Use fixed-point integers so that the sums do not depend on aggregation order.
    unit = 2**-16
    entries_df = examples_df.selectExpr("grade", "inline(features)").withColumn(
        "value", F.expr(f"bigint(value / {unit})")
    )
    aggregates = aliased_columns(
        uses="count(*)", total="sum(value)", squares="sum(value * value)"
    )
    grade_stats_df = entries_df.groupBy("feature", "grade").agg(*aggregates)
    mean_correction_sql = f"pow(sum(total), 2) / {n_examples}"
    variances_df = grade_stats_df.groupBy("feature").agg(
        *aliased_columns(
            uses="sum(uses)",
            between=f"sum(bigint(pow(total, 2) / {grade_count_sql})) - {mean_correction_sql}",
            overall=f"sum(squares) - {mean_correction_sql}",
        )
    )
    scored_df = variances_df.where("uses > 1 AND overall > 0").selectExpr(
        "feature",
        "`between` / overall AS explained",
        f"sqrt(overall / {n_examples}) * {unit} AS deviation",
    )
    top_rows = sorted(
        scored_df.orderBy(F.desc("explained"), "feature").take(max_features)
    )
    return np.array([row.feature for row in top_rows], np.int64), np.array(
        [row.explained / row.deviation for row in top_rows]
    )


def _build_feature_matrix(
    examples: pa.Table, features: np.ndarray, scales: np.ndarray
) -> SparseRows:
    """Build a sparse matrix with one row per example and one scaled column per feature, using 12 bytes per entry."""
    lengths = pc.list_value_length(examples["feature"]).to_numpy()
    rows = np.repeat(np.arange(len(examples), dtype=np.int32), lengths)
    columns = pc.index_in(
        pc.list_flatten(examples["feature"]), pa.array(features, pa.int32())
    ).to_numpy()
    values = scales.astype(np.float32)[columns]
    values *= pc.list_flatten(examples["value"]).to_numpy()
    return SparseRows(rows, columns, values, (len(examples), len(features)))


def _extract_feature_lists(texts: pa.Array) -> tuple[pa.ListArray]:
    text_idx, features, values, _ = _extract_features(texts)
    entries = pa.StructArray.from_arrays(
        [features.astype(np.int32), values.astype(np.float32)], ["feature", "value"]
    )
    return (
        to_list_array(np.searchsorted(text_idx, np.arange(len(texts) + 1)), entries),
    )


def _extract_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of text index, feature id and value, plus the token count of each text.

    If ``feature_mask`` is given, only the features it selects are returned.
    """
    words = Words.of(texts, ALPHANUMERIC)
    symbols = Words.of(texts, _SYMBOLS)
    text_idx = words.owners
    hashes = words.hashes()
    lengths = words.ends - words.starts
    is_upper = np.frombuffer(concatenate(texts)[0], np.uint8) != np.frombuffer(
        words.data, np.uint8
    )
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[2:] = (
        (hashes[2:] == hashes[1:-1])
        & (hashes[2:] == hashes[:-2])
        & (text_idx[2:] == text_idx[:-2])
    )
    shapes = ~is_repeat * (
        np.minimum(lengths, 12) * 4
        + is_upper[words.starts] * 2
        + is_upper[words.ends - 1]
    )

    groups = [
        (text_idx, hashes),
        (text_idx, shapes),
        (symbols.owners, symbols.hashes()),
    ]
    for width in _PREFIX_BYTES:
        starts = words.starts[lengths > width]
        groups.append(
            (text_idx[lengths > width], ~hash_spans(words.data, starts, starts + width))
        )
    tf_features = [
        (mix64(keys) >> np.uint64(64 - _HASH_BITS)).view(np.int64) & ~_PRESENCE
        for _, keys in groups
    ]
    features = np.concatenate([*tf_features, tf_features[0] | _PRESENCE])
    keys = (
        np.concatenate([*(indices for indices, _ in groups), text_idx]) << _HASH_BITS
    ) | features
    keys, counts = count_distinct(
        keys if feature_mask is None else keys[feature_mask[features]]
    )
    text_idx = keys >> _HASH_BITS
    features = keys % (1 << _HASH_BITS)
    token_counts = words.counts + symbols.counts
    return (
        text_idx,
        features,
        np.where(features & _PRESENCE, 1, np.sqrt(counts / token_counts[text_idx])),
        token_counts,
    )
