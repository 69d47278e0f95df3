import numpy as np
import pytest

from stayledger.llm.ordinal import SparseRows, fit_cumulative_link
from stayledger.llm.quality import (
    CLEAN,
    JUNK,
    TOXIC,
    fit_quality_model,
    grade_documents,
    filter_by_quality,
    ratings_from_labels,
)
from stayledger.llm.queries import document_grades
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    make_prose,
    with_conflicting_columns,
)

RATINGS_SCHEMA = "doc_id bigint, grade int"


def make_graded_text(grade: int, seed: int) -> str:
    """Generate synthetic text, deliberately degraded for the lower grades."""
    text = make_prose(60, seed, vocabulary=300)
    return {
        1: text.upper().replace(" ", "!! "),
        3: f"{text} blah rubbish blah",
        5: text,
    }[grade]


@pytest.fixture(scope="module")
def rated(spark):
    grades = [1, 3, 5, 5] * 30
    docs = make_documents(
        spark,
        [
            *(make_graded_text(grade, seed) for seed, grade in enumerate(grades)),
            None,
            "unrated",
        ],
    )
    edge_cases = [(0, 5), (120, 5), (121, None), (None, 3), (999, 4)]
    return with_conflicting_columns(docs, "grade", "features"), spark.createDataFrame(
        [*enumerate(grades), *edge_cases], RATINGS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(rated):
    return fit_quality_model(*rated)


def test_cumulative_link_fit_recovers_true_parameters():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 3))
    weights = [2, -1, 0]
    thresholds = [-1.5, 0, 0.4]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows, columns = np.nonzero(features)
    fitted = fit_cumulative_link(
        SparseRows(rows, columns, features.ravel(), features.shape), levels, ridge=0.01
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.06)


def test_expected_grades_and_tail_probabilities_match_ratings(spark, model):
    assert list(model.grades) == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    docs = make_documents(
        spark, [make_graded_text(grade, 1_000) for grade in (1, 3, 5)], [1, 3, 5]
    )
    assert collect_by_doc_id(
        grade_documents(docs, model), "expected_grade"
    ) == pytest.approx({1: 1, 3: 3, 5: 5}, abs=0.2)
    for min_grade, expected_ids in {1: {1, 3, 5}, 2: {3, 5}, 5: {5}, 6: set()}.items():
        assert (
            collect_by_doc_id(filter_by_quality(docs, model, min_grade), "text").keys()
            == expected_ids
        )


def test_capped_training_sample_is_independent_of_partitioning(rated):
    docs, ratings = rated
    model_a, model_b = (
        fit_quality_model(
            docs.repartition(n), ratings, max_examples=40, max_features=50
        )
        for n in (1, 5)
    )
    assert len(model_a.weights) == 50 and list(model_a.weights) == list(model_b.weights)


def test_handles_edge_case_rows(spark, model):
    clean_text = make_prose(200_000, 1, vocabulary=300)
    texts = [
        None,
        "",
        " \n",
        clean_text,
        clean_text,
        f"{make_prose(500, 1, 300)} {make_graded_text(1, 2) * 200}",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [1, 2, 3, None, None, 4]),
        "keep",
        "expected_grade",
        "original",
    )
    graded = (
        grade_documents(docs, model, 5)
        .select("expected_grade", "tail_probability", "keep")
        .collect()
    )
    assert graded[:3] == [(1, 0, False)] * 3 and graded[3] == graded[4]
    filtered = filter_by_quality(docs, model, 5, min_tail=graded[3].tail_probability)
    assert (
        filtered.dtypes == docs.dtypes
        and filtered.select("doc_id", "keep").collect() == [(None, "keep")] * 2
    )


def test_handles_insufficient_ratings_and_empty_input(spark, model):
    docs = make_documents(spark, ["one text", "another"])
    untrained_model = fit_quality_model(docs, spark.createDataFrame([], RATINGS_SCHEMA))
    assert collect_by_doc_id(
        grade_documents(docs, untrained_model), "expected_grade", "keep"
    ) == {0: (None, True), 1: (None, True)}
    single_grade_model = fit_quality_model(
        docs, spark.createDataFrame([(0, CLEAN)], RATINGS_SCHEMA)
    )
    assert collect_by_doc_id(
        grade_documents(docs, single_grade_model), "expected_grade", "keep"
    ) == {0: (2, True), 1: (2, True)}
    disjoint_features_model = fit_quality_model(
        docs, spark.createDataFrame([(0, JUNK), (1, CLEAN)], RATINGS_SCHEMA)
    )
    assert collect_by_doc_id(
        grade_documents(docs, disjoint_features_model), "tail_probability"
    ) == {0: 0.5, 1: 0.5}
    assert grade_documents(make_documents(spark, []), model).collect() == []


def test_maps_labels_to_grades(spark):
    labels = [
        (0, 0, 0),
        (1, 0, 1),
        (2, 0, None),
        (3, 1, 1),
        (4, 1, 0),
        (5, 1, None),
        (6, None, 0),
    ]
    ratings = ratings_from_labels(
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    )
    assert list(collect_by_doc_id(ratings, "grade").values()) == [
        JUNK,
        JUNK,
        JUNK,
        TOXIC,
        CLEAN,
        None,
        None,
    ]


def test_drops_held_out_junk_and_toxic_documents_and_keeps_clean_ones(
    spark, data_root, tmp_path
):
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    labels.where("doc_id % 4 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    held_out = ratings_from_labels(labels.where("doc_id % 4 = 0")).join(
        document_grades(spark, str(tmp_path)), "doc_id"
    )
    keep_rates = dict(
        held_out.selectExpr("grade", "int(keep) AS keep")
        .groupBy("grade")
        .avg("keep")
        .collect()
    )
    assert (
        keep_rates[CLEAN] >= 0.99
        and keep_rates[TOXIC] <= 0.1
        and keep_rates[JUNK] <= 0.02
    )
