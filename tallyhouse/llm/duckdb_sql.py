"""DuckDB reference SQL for the corpus queries, run against views named after the datasets."""

PAGE_RECORDS = """
WITH bodies AS (SELECT page_id, coalesce(html, '') AS body FROM pages),
originals AS (
    SELECT *, CASE WHEN strlen(body) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY body), page_id) END AS original
    FROM bodies
)
SELECT page_id, strlen(body) AS payload_bytes, sha1(body) AS payload_digest,
       CASE WHEN original IS NULL THEN 'response' ELSE 'revisit' END AS record_type, original AS refers_to
FROM originals
"""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

# A source reaches its cap (is_full) if allocating to every source at that source's cap-to-weight ratio,
# subject to their own caps, does not exceed the total budget.
SOURCE_TARGETS = f"""
WITH sizes AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sizes GROUP BY source
),
marked AS (
    SELECT a.*, sum(least(3 * b.source_size, 3 * a.source_size / a.weight * b.weight)) <= sum(b.source_size) AS is_full
    FROM sources a, sources b GROUP BY ALL
),
targets AS (
    SELECT source, source_size,
           CASE WHEN is_full THEN 3 * source_size
                ELSE weight * (sum(source_size) OVER () - sum(3 * source_size * is_full::INT) OVER ())
                     / sum(weight * (NOT is_full)::INT) OVER () END AS target
    FROM marked
)
SELECT doc_id, size, source_size, target FROM sizes JOIN targets ON sizes.source IS NOT DISTINCT FROM targets.source
"""

TEXT_MEASURES = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
triples AS (
    SELECT doc_id, i, word || ' ' || lead(word) OVER next || ' ' || lead(word, 2) OVER next AS triple
    FROM numbered WINDOW next AS (PARTITION BY doc_id ORDER BY i)
),
covered AS (
    SELECT doc_id, unnest([i, i + 1, i + 2]) AS position
    FROM (FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1)
),
repeats AS (SELECT doc_id, count(DISTINCT position) AS repeated FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""
