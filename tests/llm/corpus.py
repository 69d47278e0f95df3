"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "1234 ?!",
    "x",
    "nul\0byte nul",
    "ÉCOLE straße İ 日本語 😀 é x",
]


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    rows = zip(ids, texts, strict=True) if ids is not None else enumerate(texts)
    return spark.createDataFrame(
        [
            (doc_id, text, "en", "web", None if text is None else len(text))
            for doc_id, text in rows
        ],
        DOCUMENTS_SCHEMA,
    )


def make_benchmark(
    spark: SparkSession, items: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(items), "item_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a column for each name, plus one whose name needs quoting. Each column's value is its own name."""
    return df.withColumns({name: F.lit(name) for name in (*names, "odd.name")})


def words(num_words: int, seed: int, vocabulary: int = 1_000_000) -> list[str]:
    rng = Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioutnsrl")
    return [
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    ]


def make_prose(num_words: int, seed: int, vocabulary: int = 1_000_000) -> str:
    return " ".join(words(num_words, seed, vocabulary))


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    """Return the text after ``num_edits`` random word deletions or replacements."""
    rng, tokens = Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = rng.choice([[], ["edit"], [f"edit{seed}"]])
    return " ".join(tokens)


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect a dict from ``doc_id`` to the column value (a tuple for multiple columns). Asserts that ids are unique."""
    rows = df.selectExpr("doc_id", *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
