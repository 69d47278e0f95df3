"""Read and write WARC files (ISO 28500) as DataFrames of records.

A record consists of ``headers``, a list of ``name`` and ``value`` structs in file order, and a binary ``block``.
File I/O uses Spark's text source and sink, which pass bytes through unchanged and work on any file system.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from stayledger.functions.sql import with_columns, literal
from stayledger.llm.batches import to_list_array, lengths_to_offsets

VERSION = "WARC/1.1"
HEADERS_TYPE = "array<struct<name: string, value: string>>"

_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE)
_RECORD_SCHEMA = f"file string, headers {HEADERS_TYPE}, block binary, is_whole boolean"
_BYTES_PER_BATCH = 4 << 20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the WARC records at ``path`` as ``file``, ``headers``, ``block`` and ``is_whole``.

    Each file is read by a single task. ``*.gz`` files, with one gzip member per file or per record, are streamed
    and can be any size; other files are loaded whole. ``is_whole`` is false for truncated records, records with an
    incorrect length, and bytes outside any record, which are returned without headers. Empty files yield no records.
    """

    def read_chunks(**options: object) -> DataFrame:
        text_df = spark.read.text(path, recursiveFileLookup=True, **options)
        return text_df.selectExpr("_metadata.file_path", "binary(value)")

    gzip_df = read_chunks(lineSep=_BLANK_LINE.decode(), pathGlobFilter="*.gz")
    # Read uncompressed files whole, or Spark could split them at a blank line inside a record.
    uncompressed_df = read_chunks(wholetext=True).where(
        "NOT endswith(file_path, '.gz')"
    )
    return gzip_df.union(uncompressed_df).mapInArrow(_parse_warc_files, _RECORD_SCHEMA)


def write_warc(records_df: DataFrame, path: str, *, compress: bool = True) -> None:
    """Write ``headers`` and ``block`` to a new directory, with one WARC file per partition.

    Each compressed file is a single gzip stream. ``Content-Length`` is always recomputed. Null blocks are written
    as empty, headers with null values are omitted, and line breaks in header values are replaced with spaces.
    Rows are written in input order, without deduplication.
    """
    line_sql = "if(it.name COLLATE UTF8_LCASE != 'Content-Length', it.name || ': ' || it.value, NULL)"
    prepared_df = records_df.selectExpr(
        f"transform(headers, it -> {line_sql}) AS lines",
        "coalesce(block, X'') AS block",
    )
    has_newline_sql = (
        r"contains(concat_ws('', lines), '\r') OR contains(concat_ws('', lines), '\n')"
    )
    sanitized_lines_sql = rf"if({has_newline_sql}, transform(lines, line -> translate(line, '\r\n', '  ')), lines)"
    header_sql = rf"concat_ws('\r\n', '{VERSION}', {sanitized_lines_sql}, 'Content-Length: ' || length(block))"
    serialized_df = prepared_df.selectExpr(
        rf"string(binary({header_sql} || '\r\n\r\n') || block)"
    )
    writer = serialized_df.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(
        path, compression="gzip" if compress else "none", lineSep=_BLANK_LINE.decode()
    )


def header_value_sql(name: str, headers: str = "headers") -> str:
    """Return SQL for the value of the first header matching ``name`` (case-insensitive), or null if absent."""
    names_sql = f"CAST({headers}.name AS array<string COLLATE UTF8_LCASE>)"
    return (
        f"get({headers}, int(array_position({names_sql}, {literal(name)})) - 1).value"
    )


def header_list_sql(header_exprs: dict[str, str]) -> str:
    """Return SQL that builds a header list from a mapping of names to SQL expressions, omitting null values."""
    entries = (
        f"named_struct('name', {literal(name)}, 'value', string({value}))"
        for name, value in header_exprs.items()
    )
    return f"filter(array({', '.join(entries)}), it -> it.value IS NOT NULL)"


def parse_headers(raw_headers: Sequence[str | None]) -> pa.ListArray:
    """Parse each WARC or HTTP header section, skipping its start line and unfolding continuation lines."""
    unfolded = pc.replace_substring_regex(
        pa.array(raw_headers, pa.string()).fill_null(""), r"\r?\n[ \t]", " "
    )
    lines = pc.list_slice(pc.split_pattern(unfolded, "\n"), 1)
    parts = pc.split_pattern(lines.flatten(), ":", max_splits=1)
    is_header = parts.value_lengths().to_numpy() == 2
    fields = [
        pc.ascii_trim_whitespace(pc.list_element(parts.filter(is_header), i))
        for i in (0, 1)
    ]
    return to_list_array(
        lengths_to_offsets(is_header)[lines.offsets],
        pa.StructArray.from_arrays(fields, ["name", "value"]),
    )


def sha1_digest_sql(content: str) -> str:
    """Return SQL for the conventional WARC digest: Base32-encoded SHA-1, converted 40 bits at a time."""
    groups_sql = " || ".join(
        f"lpad(conv(substr(hex, {start}, 10), 16, 32), 8, '0')"
        for start in (1, 11, 21, 31)
    )
    base32_sql = f"translate({groups_sql}, '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')"
    return f"transform(array(sha1({content})), hex -> 'sha1:' || {base32_sql})[0]"


def record_id_sql(name: str) -> str:
    """Return SQL for a deterministic record id: the UUIDv5 of ``name`` in the URL namespace."""
    hash_sql = f"sha1(X'6BA7B8119DAD11D180B400C04FD430C8' || binary({name}))"
    variant_sql = (
        "translate(substr(hex, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab')"
    )
    groups_sql = f"left(hex, 8), substr(hex, 9, 4), '5' || substr(hex, 14, 3), {variant_sql} || substr(hex, 18, 3)"
    return f"transform(array({hash_sql}), hex -> '<urn:uuid:' || concat_ws('-', {groups_sql}, substr(hex, 21, 12)) || '>')[0]"


def with_digest_check(records_df: DataFrame) -> DataFrame:
    """Add ``digest_ok``: whether the block matches its declared digest, or null if no Base32 SHA-1 is declared."""
    declared_digest_sql = f"upper({header_value_sql('WARC-Block-Digest')})"
    check_sql = f"if({declared_digest_sql} RLIKE '^SHA1:[A-Z2-7]{{32}}$', {declared_digest_sql} = upper({sha1_digest_sql('block')}), NULL)"
    return with_columns(records_df, digest_ok=check_sql)


def _parse_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
    )
    buffer, buffered_bytes = [], 0
    for file, file_rows in groupby(rows, itemgetter(0)):
        chunks = (
            chunk + _BLANK_LINE
            for _, value in file_rows
            for chunk in value.split(_BLANK_LINE)
        )
        for header, block, is_whole in _frame(chunks):
            buffer.append((file, header.decode(errors="replace"), block, is_whole))
            buffered_bytes += len(header) + len(block)
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield _to_record_batch(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield _to_record_batch(buffer)


def _to_record_batch(records: list[tuple]) -> pa.RecordBatch:
    files, raw_headers, blocks, is_whole_flags = zip(*records)
    return pa.record_batch(
        {
            "file": files,
            "headers": parse_headers(raw_headers),
            "block": blocks,
            "is_whole": is_whole_flags,
        }
    )


def _frame(chunks: Iterator[bytes]) -> Iterator[tuple[bytes, bytes, bool]]:
    """Reassemble a file's blank-line-terminated chunks into records, using each record's ``Content-Length``."""
    remainder = b""
    while chunk := remainder or next(chunks, None):
        header, remainder = chunk.strip(b"\r\n"), b""
        if header.startswith(b"WARC/") and (
            length_match := _CONTENT_LENGTH.search(header)
        ):
            length, body = int(length_match[1]), bytearray()
            while len(body) < length + len(_BLANK_LINE) and (
                chunk := next(chunks, None)
            ):
                body += chunk
            remainder = bytes(body[length:])
            yield header, bytes(
                body[: min(length, len(body) - len(_BLANK_LINE))]
            ), remainder.startswith(_BLANK_LINE)
        elif header:
            yield b"", header, False
