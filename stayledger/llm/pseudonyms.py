"""Replace PII with keyed, format-preserving pseudonyms.

Card numbers, IBANs, US social security numbers, phone numbers, IP addresses, dates, email addresses and
credentials are validated and then permuted within their format. A pseudonym depends only on the key and the
value, so equal values map consistently across documents, tables and runs without a lookup table or a shuffle, and
distinct values stay distinct. Anyone with the key can reverse the mapping: this is not anonymisation.
"""

import logging
import re
from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from stayledger.llm.batches import with_batch_columns
from stayledger.llm.documents import with_text
from stayledger.llm.feistel import KeyedCycle
from stayledger.llm.personal_formats import FORMATS, PII_PREFILTER_PATTERN, PiiFormat

log = logging.getLogger(__name__)

PII_KINDS = frozenset(pii_format.kind for pii_format in FORMATS)
# Spark redacts config keys containing "secret" in its logs.
KEY_SETTING = "spark.stayledger.pseudonym.secret"
_INSECURE_DEFAULT_KEY = b"public key for trial runs"


def get_configured_key(spark: SparkSession) -> bytes:
    """Return the key from the Spark config, falling back to a publicly known default that offers no protection."""
    if key := spark.conf.get(KEY_SETTING, None):
        return key.encode()
    log.warning("%s is not set, so anyone can reverse these pseudonyms", KEY_SETTING)
    return _INSECURE_DEFAULT_KEY


def find_pseudonyms(
    docs: DataFrame,
    key: bytes,
    kinds: Collection[str] = PII_KINDS,
    *,
    reverse: bool = False,
) -> DataFrame:
    """Add ``new_text`` (the full ``text`` with PII of the given ``kinds`` replaced) and a ``pseudonyms`` array.

    Each entry has the ``kind``, the ``pseudonym`` and its ``start``, a zero-based code point offset into the new
    text. Overlaps resolve to the earliest match, then the longest. A text with nothing to replace, including a null
    or empty one, gets a null ``new_text`` and an empty array. Rows are processed independently, regardless of id,
    and existing columns with either name are overwritten. Empty input produces empty output.

    ``reverse`` restores the original values. The round trip is exact, except for dates whose pseudonym has an
    ambiguous format: month first or day first, zero-padded or not, ``May`` as an abbreviation or a full name.
    """
    if not key or not PII_KINDS.issuperset(kinds):
        raise ValueError(
            f"A key is needed, and the kinds must be among {', '.join(sorted(PII_KINDS))}"
        )
    cycle = KeyedCycle(key, -1 if reverse else 1)
    formats = [pii_format for pii_format in FORMATS if pii_format.kind in kinds]

    def pseudonymise_batch(texts: pa.Array) -> Iterator[tuple]:
        rows = [(None, [])] * len(texts)
        for row_idx in np.flatnonzero(
            pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).fill_null(False)
        ):
            rows[row_idx] = _pseudonymise_text(texts[row_idx].as_py(), formats, cycle)
        return zip(*rows)

    schema = "new_text string, pseudonyms array<struct<kind: string, start: bigint, pseudonym: string>>"
    return with_batch_columns(docs, pseudonymise_batch, schema)


def pseudonymise(
    docs: DataFrame,
    key: bytes,
    kinds: Collection[str] = PII_KINDS,
    *,
    reverse: bool = False,
) -> DataFrame:
    """Replace PII in ``text`` using :func:`find_pseudonyms`, preserving all rows, columns and texts without PII."""
    pseudonyms_df = find_pseudonyms(
        docs.selectExpr("struct(*) AS original", "text"), key, kinds, reverse=reverse
    )
    return with_text(pseudonyms_df, "original", "new_text")


def _pseudonymise_text(
    text: str, formats: Sequence[PiiFormat], cycle: KeyedCycle
) -> tuple[str | None, list[tuple]]:
    segments = []
    entries = []
    read_pos = 0
    write_pos = 0
    for start, end, kind, pseudonym in sorted(
        _iter_valid_matches(text, formats, cycle), key=lambda m: (m[0], -m[1])
    ):
        if start >= read_pos:
            segments += text[read_pos:start], pseudonym
            entries.append((kind, write_pos + start - read_pos, pseudonym))
            read_pos, write_pos = end, write_pos + start - read_pos + len(pseudonym)
    return "".join([*segments, text[read_pos:]]) if entries else None, entries


def _iter_valid_matches(
    text: str, formats: Sequence[PiiFormat], cycle: KeyedCycle
) -> Iterator[tuple[int, int, str, str]]:
    """Yield ``(start, end, kind, replacement)`` for each match that passes validation."""
    offset = 0
    for line in text.split("\n"):
        for pii_format in formats if re.search(PII_PREFILTER_PATTERN, line) else ():
            for match in pii_format.pattern.finditer(line):
                if pseudonym := pii_format.permute(match, cycle):
                    prefix = line[match.start() : match.start("value")]
                    suffix = line[match.end("value") : match.end()]
                    yield offset + match.start(), offset + match.end(), pii_format.kind, prefix + pseudonym + suffix
        offset += len(line) + 1
