"""DuckDB reference SQL for the corpus query columns that need no model. Assumes unique ids.

These queries unnest every word and compare all documents that share a shingle, so use them only to validate samples.
"""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TEXT = "coalesce(text, '')"


def _lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


_WORDS = f"regexp_extract_all({_TEXT}, '{_WORD_PATTERN}')"
_LOWER_WORDS = f"regexp_extract_all({_lower(_TEXT)}, '{_WORD_PATTERN}')"
_NORMALISED_WORDS = (
    f"regexp_extract_all({_lower(_TEXT)}, '{_ALPHANUMERIC_WORD_PATTERN}')"
)


def _ngrams_sql(
    words_expr: str, n: int, table: str = "documents", key: str = "doc_id"
) -> str:
    """Build a subquery with each ``word``, its index ``place``, ``n_words`` and the up-to-`n`-gram ``run`` it starts."""
    lead_exprs = ", ".join(f"lead(word, {offset}) OVER own" for offset in range(1, n))
    return f"""(
        SELECT *, concat_ws(' ', word, {lead_exprs}) AS run
        FROM (
            SELECT {key}, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word
            FROM (SELECT {key}, {words_expr} AS words FROM {table})
        )
        WINDOW own AS (PARTITION BY {key} ORDER BY place)
    )"""


def _matches(pattern: str, min_length: int) -> str:
    return f"len([found FOR found IN regexp_extract_all({_TEXT}, $${pattern}$$, 1) IF length(found) >= {min_length}])"


_SECRET_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

SECRET_COUNTS = f"""
SELECT doc_id, {_matches(_SECRET_ASSIGNMENT_PATTERN, 6)} AS n_assign, {_matches("(AKIA[A-Z0-9]+)", 20)} AS n_access,
    {_matches("([0-9a-f]+)", 24)} AS n_hex
FROM documents
"""

# Water-filling allocation: sources hit their cap in order of words per weight, raising the level for the rest.
SOURCE_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (2 * sum(source_size) OVER rest - 0.5 * sum(source_size) OVER ()) / sum(weight) OVER rest AS level
    FROM sources WINDOW rest AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 2 * source_size)::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

MATCHING_URL_RULES = f"""
WITH parts AS (
    SELECT page_id, {_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules (suffix, folder) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
)
SELECT page_id, host, path, arg_max(suffix || folder, length(suffix || folder)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, folder)
GROUP BY ALL
"""

LICENSE_PHRASES = f"""
WITH phrases (phrase, label) AS (
    VALUES ('cc by', 'cc-by'), ('general public license', 'gpl'), ('all rights reserved', 'reserved')
),
found AS (
    SELECT doc_id, place, label FROM {_ngrams_sql(_NORMALISED_WORDS, 3)} JOIN phrases ON starts_with(run || ' ', phrase || ' ')
)
SELECT doc_id, len({_NORMALISED_WORDS}) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN found USING (doc_id)
GROUP BY ALL
"""

QUALITY_COUNTS = f"""
WITH repeats AS (
    SELECT doc_id, place FROM {_ngrams_sql(_WORDS, 3)} WHERE place + 3 <= n_words
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT inside) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS inside FROM repeats) GROUP BY doc_id
),
lined AS (
    SELECT doc_id, text, [line FOR line IN string_split({_TEXT}, chr(10)) IF regexp_matches(line, '{_WORD_PATTERN}')] AS lines
    FROM documents
)
SELECT doc_id, len({_WORDS}) AS n_words, length(regexp_replace({_TEXT}, '[[:space:]]', '', 'g')) AS word_chars,
    len(regexp_extract_all({_TEXT}, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

BENCHMARK_OVERLAP = f"""
WITH found AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(own.place, own.place + least(items.n_words, 10))) AS hit
    FROM {_ngrams_sql(_NORMALISED_WORDS, 10)} own JOIN {_ngrams_sql(_NORMALISED_WORDS, 10, "benchmark", "item_id")} items USING (word)
    WHERE items.place <= greatest(items.n_words - 10, 0) AND starts_with(own.run || ' ', items.run || ' ')
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len({_NORMALISED_WORDS}) AS n_words FROM documents) LEFT JOIN found USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, run FROM {_ngrams_sql(_LOWER_WORDS, 5)} WHERE place <= greatest(n_words - 5, 0)
),
sizes AS (SELECT doc_id, count(run) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
members AS MATERIALIZED (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT ours.doc_id, theirs.doc_id AS partner
    FROM members ours JOIN members theirs USING (run)
    GROUP BY ours.doc_id, theirs.doc_id, ours.n_shingles, theirs.n_shingles
    HAVING 100 * count(*) >= 75 * (ours.n_shingles + theirs.n_shingles - count(*))
),
reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id) WHERE origin < partner
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
