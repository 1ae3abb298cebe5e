"""Brute-force reference implementations of selected corpus queries in DuckDB SQL."""

_COMPONENTS_SQL = """
    reach(id, other) AS (
        SELECT id, id FROM items
        UNION
        SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
    ),
    classes AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)
"""

EMBEDDING_DUPLICATES = f"""
    WITH RECURSIVE items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
    usable AS MATERIALIZED (
        SELECT * FROM items
        WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
    ),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.id <> b.id
        WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.95 END
    ),
    {_COMPONENTS_SQL}
    SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = classes.id) AS n_links,
           component_id, id = component_id AS kept
    FROM classes
"""

_LOWER_ASCII = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

DOCUMENT_DUPLICATES = f"""
    WITH RECURSIVE words AS (
        SELECT doc_id AS id,
               regexp_extract_all(translate(coalesce(text, ''), {_LOWER_ASCII}), {_WORD_PATTERN}) AS w
        FROM documents
    ),
    shingles AS MATERIALIZED (
        SELECT DISTINCT id,
               string_agg(word, ' ') OVER (
                   PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
               ) AS shingle
        FROM (SELECT id, len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS place FROM words)
        QUALIFY place <= greatest(n - 4, 0)
    ),
    items AS MATERIALIZED (
        SELECT id, count(shingle) AS n FROM words LEFT JOIN shingles USING (id) GROUP BY id
    ),
    links AS MATERIALIZED (
        SELECT pairs.id, other
        FROM (
            SELECT a.id, b.id AS other, count(*) AS shared
            FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
        ) pairs JOIN items a ON a.id = pairs.id JOIN items b ON b.id = other
        WHERE 100 * shared >= 80 * (a.n + b.n - shared)
    ),
    {_COMPONENTS_SQL}
    SELECT id AS doc_id, n AS n_shingles, component_id, id = component_id AS kept
    FROM classes JOIN items USING (id)
"""

URL_VERDICTS = f"""
    WITH urls AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_ASCII})
                   AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    ),
    sites(verdict, host, path) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
               ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
    ),
    spam(word) AS (
        VALUES ('bets'), ('betting'), ('casino'), ('pills'), ('poker'),
               ('porn'), ('viagra'), ('xxx')
    )
    SELECT page_id, u.host, u.path, s.host || s.path AS rule,
           coalesce(s.verdict, if(word IS NULL, 'allow', 'block')) AS verdict,
           if(s.host IS NULL, '*^' || word || '^*', NULL) AS pattern
    FROM urls u
    LEFT JOIN sites s ON ends_with('.' || u.host, '.' || s.host) AND starts_with(u.path, s.path)
    LEFT JOIN spam ON list_contains(regexp_extract_all(u.host, '[a-z0-9]+'), word)
    QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY length(s.host || s.path) DESC, length(word) DESC, word DESC
    ) = 1
"""

TEXT_STATISTICS = f"""
    WITH words AS MATERIALIZED (
        SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place
        FROM (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS w FROM documents)
    ),
    windows AS (
        SELECT doc_id, place,
               word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS three
        FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    ),
    repeats AS MATERIALIZED (
        SELECT doc_id, unnest(range(place, place + 3)) AS place
        FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1)
    ),
    texts AS (
        SELECT doc_id, coalesce(text, '') AS whole,
               [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})]
                   AS lines
        FROM documents
    ),
    counts AS (
        SELECT doc_id,
               (SELECT count(*) FROM words w WHERE w.doc_id = t.doc_id) AS n_words,
               length(whole) - length(regexp_replace(whole, {_WORD_PATTERN}, '', 'g')) AS word_chars,
               len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
               len(lines) - len(list_distinct(lines)) AS n_dup_lines,
               (SELECT count(DISTINCT place) FROM repeats r WHERE r.doc_id = t.doc_id)
                   AS n_repeat_words
        FROM texts t
    )
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM counts
"""
