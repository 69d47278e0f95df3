"""DuckDB reference queries that compute the expected results of SQL-expressible corpus jobs, without any pruning."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i + 1:i + 4] FOR i IN range(greatest(len(words) - 3, 1))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), postings AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT DISTINCT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS item, least(len(item), 10) AS width
    FROM benchmark WHERE len(item) > 0
), windows AS (
    SELECT item_id, item, width, unnest(range(len(item) - width + 1)) AS in_item FROM items
), runs AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS in_text,
        unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS run
    FROM texts, (SELECT DISTINCT width FROM items)
), hits AS (
    SELECT doc_id, item_id, item, width, in_text, in_text - in_item AS shift,
        in_text - row_number() OVER (PARTITION BY doc_id, item_id, item, shift ORDER BY in_text) AS streak
    FROM runs JOIN windows ON run = item[in_item + 1:in_item + width]
), matches AS (
    SELECT doc_id, item_id, range(min(in_text), max(in_text) + width) AS places
    FROM hits GROUP BY doc_id, item_id, item, width, shift, streak
)
SELECT doc_id, any_value(len(words)) AS n_words,
    coalesce(list_unique(flatten(list(places))), 0)::BIGINT AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated,
    coalesce(max(len(places)), 0) AS longest_match
FROM texts LEFT JOIN matches USING (doc_id) GROUP BY doc_id
"""
