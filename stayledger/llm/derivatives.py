"""Metadata (WAT-style) and plain-text conversion (WET-style) records derived from web captures.

Each derived record references its response in ``WARC-Refers-To`` and inherits that response's headers and digests.
Its id is computed from the response, so task retries and reruns produce identical bytes. No shuffle is needed.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.sql import with_columns, literal, literals
from stayledger.llm.batches import with_batch_columns
from stayledger.llm.warc import (
    HEADERS_TYPE,
    header_value_sql,
    header_list_sql,
    parse_headers,
    record_id_sql,
    sha1_digest_sql,
)
from stayledger.llm.web_pages import parse_response

# Headers that describe one record rather than the capture. The metadata record keeps them in its block.
_GENERATED_HEADERS = (
    "warc-type",
    "warc-record-id",
    "warc-refers-to",
    "warc-refers-to-target-uri",
    "warc-refers-to-date",
    "warc-concurrent-to",
    "warc-warcinfo-id",
    "warc-ip-address",
    "warc-block-digest",
    "warc-payload-digest",
    "warc-identified-payload-type",
    "warc-segment-number",
    "content-type",
    "content-length",
)
_PAGE_SCHEMA = f"""outcome string, http_head string, payload_start int, title string, text string,
    links array<struct<url: string, text: string>>, http_headers {HEADERS_TYPE}"""

_ENVELOPE_SQL = f"""to_json(named_struct('Envelope', named_struct(
    'WARC-Headers', headers,
    'Block-Digest', block_digest,
    'Block-Length', length(block),
    'Payload-Digest', payload_digest,
    'HTTP-Response', named_struct(
        'Status', try_cast(regexp_extract(http_head, {literal(r'^[^ ]+ +([0-9]+)')}) AS int),
        'Headers', http_headers),
    'HTML', named_struct('Title', title, 'Links', links),
    'Conversion', named_struct('Outcome', outcome, 'WARC-Record-ID', conversion_id))))"""


def derive_records(records: DataFrame) -> DataFrame:
    """Return the ``headers`` and ``block`` of the records derived from each response in ``records``.

    Every response produces a ``metadata`` record: JSON with all its WARC and HTTP headers, the digests of its raw
    bytes, its title and links. HTML and plain-text responses of any length, even empty, also produce a ``conversion``
    record, and the two reference each other in ``WARC-Concurrent-To``. For other responses, including null blocks, the
    metadata records why there is no conversion. ``WARC-Source-Block-Digest`` and ``WARC-Source-Payload-Digest`` use
    the digests declared by the response, falling back to the computed ones.

    A response without an id is referenced by a content-derived id. Duplicate responses produce duplicate records.
    Other record types, records with null headers and empty input produce no rows. No other columns are read.
    """
    responses_df = records.select("headers", "block").where(
        f"lower({header_value_sql('WARC-Type')}) = 'response'"
    )
    pages_df = with_batch_columns(
        responses_df, _parse_responses, _PAGE_SCHEMA, source=F.col("block")
    )
    with_digests_df = with_columns(
        pages_df,
        block_digest=sha1_digest_sql("block"),
        payload_digest=sha1_digest_sql("substr(block, payload_start + 1)"),
    )
    content_sql = "concat_ws(' ', to_json(headers), block_digest)"
    with_source_id_df = with_columns(
        with_digests_df,
        source_id=f"coalesce({header_value_sql('WARC-Record-ID')}, {record_id_sql(content_sql)})",
    )
    source_headers = header_list_sql(
        {
            "WARC-Refers-To": "source_id",
            "WARC-Source-Block-Digest": f"coalesce({header_value_sql('WARC-Block-Digest')}, block_digest)",
            "WARC-Source-Payload-Digest": f"coalesce({header_value_sql('WARC-Payload-Digest')}, payload_digest)",
        }
    )
    linked_df = with_columns(
        with_source_id_df,
        metadata_id=record_id_sql("source_id || '#metadata'"),
        conversion_id="if(text IS NULL, NULL, "
        + record_id_sql("source_id || '#conversion'")
        + ")",
        inherited=f"{source_headers} || filter(headers, it -> lower(it.name) NOT IN ({literals(_GENERATED_HEADERS)}))",
    )
    stack_sql = f"""stack(2,
        'metadata', metadata_id, conversion_id, 'application/json', {_ENVELOPE_SQL},
        'conversion', conversion_id, metadata_id, 'text/plain; charset=utf-8', text)"""
    derived_df = linked_df.selectExpr(
        "inherited", f"{stack_sql} AS (kind, id, sibling_id, media_type, content)"
    )
    record_headers = header_list_sql(
        {
            "WARC-Type": "kind",
            "WARC-Record-ID": "id",
            "WARC-Concurrent-To": "sibling_id",
            "WARC-Block-Digest": sha1_digest_sql("content"),
            "Content-Type": "media_type",
        }
    )
    return derived_df.where("id IS NOT NULL").selectExpr(
        f"{record_headers} || inherited AS headers", "binary(content) AS block"
    )


def _parse_responses(blocks: pa.Array) -> tuple:
    pages = [parse_response(block) for block in blocks.to_pylist()]
    return *zip(*pages), parse_headers([page.http_head for page in pages])
