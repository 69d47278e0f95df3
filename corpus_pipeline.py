"""Turn raw documents into a sequence packing plan: filter, deduplicate, decontaminate, pseudonymise and pack.

Each stage takes the Spark session, the output of the previous stage, and the data directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns, including extra ones.
Texts are never truncated, every stage accepts a null ``lang``, ``source`` or ``n_chars``, and empty input produces
empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from stayledger.cli import main
from stayledger.llm.decontamination import decontaminate
from stayledger.llm.jaccard import drop_near_duplicates
from stayledger.llm.packing import with_token_stats, pack_best_fit
from stayledger.llm.pseudonyms import get_configured_key, pseudonymise
from stayledger.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    ratings_from_labels,
)
from stayledger.llm.shingles import Similarity
from stayledger.llm.tokenizing import TextEncoder
from stayledger.operators.sizing import repartition_small_input
from stayledger.sinks.scratch import new_scratch_folder
from stayledger.sources.tables import ParquetTables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and those classified as junk or toxic by a model trained on the labelled documents.

    Duplicate rows are kept or dropped together. If no document is labelled, no model is trained and all rows are kept.
    """
    ratings = ratings_from_labels(ParquetTables(spark, sf_dir)["labels"])
    return filter_by_quality(docs, fit_quality_model(docs, ratings))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping a single row with the smallest id from each cluster.

    Documents are linked when their 5-word shingles reach a Jaccard similarity of 0.8. Texts without words and rows
    without an id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that consist mostly of them.

    All other rows are unchanged, including null texts, empty texts and duplicate rows.
    """
    return decontaminate(docs, ParquetTables(spark, sf_dir)["benchmark"])


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII and credentials using the key configured for the session. No rows are dropped."""
    return pseudonymise(docs, get_configured_key(spark))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of every row into training sequences. A null or empty text yields only its end token."""
    return pack_best_fit(with_token_stats(docs, TextEncoder.default()))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("pii", replace_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packing plan for the output of the ``pii`` stage.

    Each stage's output is written as Parquet to a new ``out_dir`` subdirectory named after the stage, then read back.
    """
    docs = ParquetTables(spark, sf_dir)["documents"]
    out_dir = out_dir or new_scratch_folder(spark, "corpus")
    for name, stage_fn in STAGES:
        stage_fn(spark, repartition_small_input(docs, "doc_id"), sf_dir).write.parquet(
            f"{out_dir}/{name}"
        )
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    sys.exit(
        main(
            jobs={"run": run},
            program="corpus_pipeline.py",
            about=__doc__.splitlines()[0],
        )
    )
