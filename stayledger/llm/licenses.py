"""Detect licence texts and notices by the Dice coefficient of word bigrams, using only built-in Spark functions.

Candidate passages are the full text, each paragraph, each line, and each block of consecutive lines that all share
at least half their bigrams with the templates. Sets of n and m bigrams have a coefficient of at most
2 min(n, m) / (n + m). A passage is therefore compared only with templates of similar size, and is skipped if too few
of its bigrams occur in any template. The templates are embedded as a literal, so no shuffle is needed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stayledger.functions.sql import with_columns, identifier, literal, aliased_columns
from stayledger.llm.license_templates import TEMPLATES

Templates = Mapping[str, Sequence[str]]

MIN_DICE_PERCENT = 80
# Limits the template data collected to the driver and sent to the executors.
MAX_TEMPLATE_CHARS = 5_000_000

# Copyright statements are stripped because their holder and years vary. "All rights reserved" is preserved.
_COPYRIGHT_PATTERN = r"(?m)^[^\p{L}\n]{0,12}copyright (?:\(c\)|©|\d{4})[^\n]{0,120}?(?=all rights reserved|$)"
_NON_WORD_PATTERN = r"[^a-z \n\p{L}\p{N}]"


def scan_licenses(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    min_percent: int = MIN_DICE_PERCENT,
) -> DataFrame:
    """Add the ``licenses`` found in the full ``text``, best first, and the top match as ``license`` and ``dice``.

    Matching ignores case, punctuation, the licence/license spelling and copyright statements. Each passage matches
    its most similar template if the Dice coefficient is at least ``min_percent``. Ties are broken by identifier.

    Texts with no match, including null and empty texts, get an empty list and nulls. Rows are processed independently
    regardless of id, and existing columns with the three output names are replaced. Empty input produces empty output.
    """
    if not 1 <= min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    templates_sql, vocabulary_sql = _template_constants(
        docs.sparkSession, templates, min_percent
    )

    passages = _let(
        "plain", _normalise_text("text"), _passage_stats_sql("plain", vocabulary_sql)
    )
    can_match = f"passage.n > 0 AND {200 - min_percent}L * size(passage.known) >= {min_percent}L * passage.n"
    candidates = f"filter({templates_sql}, template -> passage.n >= template.smallest AND passage.n <= template.largest)"
    dice = "2 * size(array_intersect(passage.known, template.bigrams)) / (passage.n + size(template.bigrams))"
    # Negate the coefficient so that array_min selects the best match and breaks ties by identifier.
    best_match = f"array_min(transform({candidates}, template -> struct(-{dice} AS rank, template.license AS name)))"
    passage_matches = f"transform(filter({passages}, passage -> {can_match}), passage -> {best_match})"
    matches = f"sort_array(filter({passage_matches}, match -> -match.rank >= {min_percent} / 100))"

    best_per_license = "struct(name AS license, -element_at(matches.rank, int(array_position(matches.name, name))) AS dice)"
    licenses = _let(
        "matches",
        matches,
        f"transform(array_distinct(matches.name), name -> {best_per_license})",
    )
    result = "struct(get(found, 0).license AS license, get(found, 0).dice AS dice, found AS licenses)"
    other_columns = docs.drop("license", "dice", "licenses").columns
    return docs.selectExpr(
        *map(identifier, other_columns),
        f"inline(transform(array({licenses}), found -> {result}))",
    )


def _template_constants(
    spark: SparkSession, templates: Templates, min_percent: int
) -> tuple[str, str]:
    """Build SQL literals for the templates, each with its passage size bounds, and for their bigram vocabulary."""
    rows = [(name, text) for name, texts in templates.items() for text in texts]
    if not 0 < sum(len(text) for _, text in rows) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates must hold some text, and no more than {MAX_TEMPLATE_CHARS:,} characters"
        )
    entries = ", ".join(f"({literal(name)}, {literal(text)})" for name, text in rows)
    texts = spark.range(1, numPartitions=1).selectExpr(
        f"inline(array({entries})) AS (license, text)"
    )
    bigram_sets = texts.selectExpr(
        "license", f"explode(array({_bigram_set(_normalise_text('text'))})) AS bigrams"
    )
    with_bounds = with_columns(
        bigram_sets.where("size(bigrams) > 0"),
        smallest=f"ceil(size(bigrams) * {min_percent}L / {200 - min_percent})",
        largest=f"size(bigrams) * {200 - min_percent}L DIV {min_percent}",
    )
    templates_json, bigrams = with_bounds.select(
        *aliased_columns(
            as_json="to_json(collect_list(struct(*)))",
            bigrams="array_distinct(flatten(collect_list(bigrams)))",
        )
    ).first()
    templates_sql = f"from_json({literal(templates_json)}, 'array<{with_bounds.schema.simpleString()}>')"
    return templates_sql, ", ".join(f"{bigram}L" for bigram in bigrams) or "NULL"


def _passage_stats_sql(normalised: str, vocabulary_sql: str) -> str:
    """Build SQL for each passage's distinct bigram count (``n``) and its bigrams found in any template (``known``)."""
    stats = f"struct(size(bigrams) AS n, filter(bigrams, bigram -> bigram IN ({vocabulary_sql})) AS known)"
    stats_fn = f"passage -> {_let('bigrams', _bigram_set('passage'), stats)}"
    # Normalised text never contains '|', so it is a safe delimiter to replace each line that ends a block.
    masked_lines = "zip_with(lines, measured, (line, it) -> if(2 * size(it.known) >= it.n, line, '|'))"
    blocks = rf"split(array_join({masked_lines}, '\n'), '\n*+[|][|\n]*+')"
    multiline = rf"array_except(array({normalised}) || split({normalised}, '\n *+\n') || {blocks}, lines)"
    all_stats = _let(
        "measured",
        f"transform(lines, {stats_fn})",
        f"measured || transform({multiline}, {stats_fn})",
    )
    return _let("lines", rf"array_remove(split({normalised}, '\n'), '')", all_stats)


def _normalise_text(text: str) -> str:
    """Build SQL that normalises text to lower-case words separated only by spaces and line breaks."""
    strip_copyright = f"if(contains(it, 'copyright '), regexp_replace(it, {literal(_COPYRIGHT_PATTERN)}, ''), it)"
    stripped = _let("it", f"lower(coalesce({text}, ''))", strip_copyright)
    return f"replace(regexp_replace({stripped}, {literal(_NON_WORD_PATTERN)}, ' '), 'licenc', 'licens')"


def _bigram_set(normalised: str) -> str:
    """Build SQL that returns the distinct word bigrams as 64-bit hashes."""
    words = rf"array_remove(split(replace({normalised}, '\n', ' '), ' '), '')"
    bigrams = "transform(slice(words, 2, size(words)), (word, place) -> xxhash64(words[place], word))"
    return _let("words", words, f"array_distinct({bigrams})")


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` in ``body``, so ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
