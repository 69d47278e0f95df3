"""Jobs that run each operator with its production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text), each as a file or directory named ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from stayledger.functions.sql import with_columns, aliased_columns
from stayledger.llm.decontamination import MatchLimits, find_contamination
from stayledger.llm.derivatives import derive_records
from stayledger.llm.fingerprints import fingerprint
from stayledger.llm.jaccard import jaccard_components
from stayledger.llm.language import identify_language, learn_profiles
from stayledger.llm.licenses import scan_licenses
from stayledger.llm.packing import assemble_sequences, with_token_stats, pack_best_fit
from stayledger.llm.pseudonyms import get_configured_key, find_pseudonyms
from stayledger.llm.quality import (
    fit_quality_model,
    grade_documents,
    ratings_from_labels,
)
from stayledger.llm.shingles import Similarity
from stayledger.llm.token_store import ids_crc32, read_token_store, write_token_store
from stayledger.llm.tokenizing import TextEncoder
from stayledger.llm.warc import (
    header_value_sql,
    read_warc,
    with_digest_check,
    write_warc,
)
from stayledger.operators.sizing import repartition_small_input
from stayledger.sinks.scratch import new_scratch_folder
from stayledger.sources.tables import ParquetTables


def archive_derivatives(
    spark: SparkSession, warc_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a metadata and a plain-text record for each response in a directory of WARC files, and read them back."""
    out_dir = out_dir or new_scratch_folder(spark, "derivatives")
    write_warc(derive_records(read_warc(spark, warc_dir)), out_dir)
    return with_digest_check(read_warc(spark, out_dir)).select(
        *aliased_columns(
            warc_type=header_value_sql("WARC-Type"),
            record_id=header_value_sql("WARC-Record-ID"),
            refers_to=header_value_sql("WARC-Refers-To"),
            concurrent_to=header_value_sql("WARC-Concurrent-To"),
            target_uri=header_value_sql("WARC-Target-URI"),
            source_payload_digest=header_value_sql("WARC-Source-Payload-Digest"),
            block_digest=header_value_sql("WARC-Block-Digest"),
            verified="is_whole AND digest_ok",
            content="string(block)",
        ),
        "headers"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by keyed, format-preserving pseudonyms, along with their offsets."""
    pseudonyms_df = find_pseudonyms(
        _read_documents(spark, data_dir), get_configured_key(spark)
    )
    return pseudonyms_df.selectExpr(
        "doc_id",
        "coalesce(new_text, text) AS text",
        "bigint(size(pseudonyms)) AS n_replaced",
        "pseudonyms",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence texts and notices in each document and report their similarity scores."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "license", "dice", "licenses"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_components(
        _read_documents(spark, data_dir), Similarity(words=4, percent=85)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of them. The ``held_out`` third is for evaluation."""
    docs = with_columns(
        _read_documents(spark, data_dir), held_out="crc32(string(doc_id)) % 3 <=> 1"
    )
    predictions_df = identify_language(
        docs.select("doc_id", "held_out", "text"),
        learn_profiles(docs.where("NOT held_out")),
    )
    return predictions_df.drop("text")


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, read it back, and return each document's offset, length and checksum."""
    out_dir = out_dir or new_scratch_folder(spark, "token-store")
    write_token_store(
        ParquetTables(spark, data_dir)["documents"],
        out_dir,
        TextEncoder.default(tokenizer_dir),
    )
    tokens_df = read_token_store(spark, out_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", ids_crc32("token_ids").alias("ids_crc32")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document as a set of content-defined chunks, for measuring containment between documents."""
    return _read_documents(spark, data_dir).select(
        "doc_id", fingerprint().alias("fingerprint")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams or by full matches of shorter items."""
    benchmark_df = ParquetTables(spark, data_dir)["benchmark"]
    return find_contamination(
        _read_documents(spark, data_dir), benchmark_df, MatchLimits(words=10)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "longest_match",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build a plan that packs document chunks into training sequences, with no repeated source or text in a sequence."""
    return pack_best_fit(
        with_token_stats(
            _read_documents(spark, data_dir), TextEncoder.default(tokenizer_dir)
        )
    )


def training_sequences(spark: SparkSession, plan_dir: str, store_dir: str) -> DataFrame:
    """Assemble each sequence's token ids from a saved packing plan and a token store of the same documents."""
    return assemble_sequences(
        spark.read.parquet(plan_dir), read_token_store(spark, store_dir)
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (0 junk, 1 toxic, 2 clean), probability of being clean and keep flag."""
    tables = ParquetTables(spark, data_dir)
    model = fit_quality_model(
        tables["documents"], ratings_from_labels(tables["labels"])
    )
    return grade_documents(
        _read_documents(spark, data_dir).select("doc_id", "text"), model
    ).drop("text")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        ParquetTables(spark, data_dir)["documents"], "doc_id"
    )


JOBS = {
    job.__name__: job
    for job in (
        archive_derivatives,
        pseudonymised_documents,
        document_licenses,
        near_duplicate_groups,
        predicted_languages,
        stored_token_ids,
        document_fingerprints,
        benchmark_contamination,
        packed_sequences,
        training_sequences,
        document_grades,
    )
}
