from importlib.resources import files

import pytest

from stayledger.cli import main
from stayledger.llm.expected import BENCHMARK_CONTAMINATION, NEAR_DUPLICATE_GROUPS
from stayledger.llm.queries import JOBS
from stayledger.llm.token_store import read_token_store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_benchmark,
    make_documents,
    mutate_text,
    make_prose,
)
from tests.support.compare import assert_equals_sql

STATEMENTS = {
    "near_duplicate_groups": NEAR_DUPLICATE_GROUPS,
    "benchmark_contamination": BENCHMARK_CONTAMINATION,
}


@pytest.fixture(scope="module")
def data_dir(spark, tiny_dir, tmp_path_factory) -> str:
    """Write the sample tables with synthetic edge-case documents and short benchmark items appended."""
    folder = tmp_path_factory.mktemp("corpus")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(mutate_text(make_prose(90, 1), seed % 4, seed) for seed in range(20)),
    ]
    extra_rows = {
        "documents": make_documents(spark, texts, range(-len(texts), 0)),
        "benchmark": make_benchmark(
            spark,
            [
                (9, "X"),
                (10, make_prose(4, 1)),
                (10, make_prose(40, 1)),
                (None, "byte"),
                (11, None),
            ],
        ),
    }
    for name, df in extra_rows.items():
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").union(df).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_equals_sql(JOBS[job](spark, data_dir), STATEMENTS[job], data_dir)


def test_cli_builds_training_sequences_from_documents(spark, data_dir, tmp_path):
    store_dir, plan_dir, sequences_dir = (
        str(tmp_path / name) for name in ("store", "plan", "sequences")
    )
    commands = [
        ["stored_token_ids", data_dir, "--out-dir", store_dir],
        ["packed_sequences", data_dir, "--save", plan_dir],
        ["training_sequences", plan_dir, store_dir, "--save", sequences_dir],
    ]
    assert [main([*command, "--show", "0"], jobs=JOBS) for command in commands] == [
        0,
        0,
        0,
    ]
    packed_tokens, stored_tokens = (
        sorted(
            token for row in df.select("token_ids").collect() for token in row.token_ids
        )
        for df in (
            spark.read.parquet(sequences_dir),
            read_token_store(spark, store_dir),
        )
    )
    assert packed_tokens == stored_tokens


def test_readme_lists_every_job():
    readme = (files("stayledger.llm") / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
