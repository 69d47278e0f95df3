import pytest

import corpus_pipeline
from stayledger.llm.decontamination import REDACTION_MARKER
from stayledger.sinks.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_benchmark,
    collect_by_doc_id,
    make_documents,
    mutate_text,
    make_prose,
    with_conflicting_columns,
)

BENCHMARK_ITEM = make_prose(15, 500, vocabulary=400)
# Synthetic email address.
EMAIL = "jo.doe@example.com"


def make_clean_text(seed: int) -> str:
    return make_prose(150, seed, vocabulary=400)


def make_low_quality_text(seed: int) -> str:
    """Return text deliberately corrupted with symbol noise."""
    return make_clean_text(seed).replace(" ", "### ")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labelled_texts = [
        make_low_quality_text(seed) if seed < 10 else make_clean_text(seed)
        for seed in range(30)
    ]
    injected_texts = [
        make_low_quality_text(30),
        make_clean_text(10),
        mutate_text(make_clean_text(11), 1, 1),
        f"{make_clean_text(33)} {BENCHMARK_ITEM}",
        f"{make_clean_text(34)} {EMAIL}",
        None,
    ]
    make_documents(spark, labelled_texts + injected_texts).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = spark.range(30).selectExpr(
        "id AS doc_id", "int(id >= 10) AS quality", "0 AS toxic"
    )
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    make_benchmark(spark, [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    expected_dtypes = docs.dtypes
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(run_stage(spark, docs, data_dir))
        assert (
            docs.dtypes == expected_dtypes
            and docs.where("n_chars != length(text)").isEmpty()
        )
        results.append(collect_by_doc_id(docs, "text"))
    quality_filtered, deduplicated, decontaminated, pii_redacted = results
    assert quality_filtered.keys() == {*range(10, 30), 31, 32, 33, 34}
    assert quality_filtered.keys() - deduplicated.keys() == {31, 32}
    assert decontaminated == deduplicated | {
        33: f"{make_clean_text(33)} {REDACTION_MARKER}"
    }
    assert (
        pii_redacted == decontaminated | {34: pii_redacted[34]}
        and EMAIL not in pii_redacted[34]
    )
    assert (
        collect_by_doc_id(
            corpus_pipeline.run(spark, data_dir, str(tmp_path)), "bin_id"
        ).keys()
        == pii_redacted.keys()
    )
    assert (
        collect_by_doc_id(spark.read.parquet(str(tmp_path / "pii")), "text")
        == pii_redacted
    )


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("quality", 3),
        ("near_duplicates", 5),
        ("decontamination", 6),
        ("pii", 6),
        ("packing", 6),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, data_dir, name, rows_left
):
    run_stage = dict(corpus_pipeline.STAGES)[name]
    texts = [
        *EDGE_CASE_TEXTS[:3],
        make_clean_text(1),
        make_clean_text(1),
        make_prose(100_000, 2, vocabulary=400),
    ]
    docs = (
        make_documents(spark, texts, [100, 101, 102, 20, 20, None])
        .replace("web", None)
        .replace("en", None)
    )
    docs = with_conflicting_columns(
        docs,
        "keep",
        "component_id",
        "n_hit",
        "new_text",
        "n_tokens",
        "original",
        "quality",
    )
    result = run_stage(spark, docs, data_dir)
    if name == "packing":
        result = result.where("token_start = 0")
    else:
        assert result.dtypes == docs.dtypes
    assert result.count() == rows_left
    assert run_stage(spark, make_documents(spark, []), data_dir).collect() == []


def test_empty_tables_produce_empty_packing_plan(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
