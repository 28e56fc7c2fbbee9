"""DuckDB statements for the corpus queries that can be expressed in SQL."""

_CASE_FOLDED_SQL = """
    SELECT *,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
"""

EXACT_DUPLICATES_SQL = f"""
WITH folded AS ({_CASE_FOLDED_SQL})
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM folded
WINDOW same AS (PARTITION BY content)
"""

JACCARD_CLUSTERS_SQL = rf"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS w FROM ({_CASE_FOLDED_SQL})
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 2], ' ')
                   FOR i IN range(1, greatest(len(w) - 1, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
meetings AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b ON a.s = b.s AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM meetings JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.n + y.n - common)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT a AS doc_id, count(*) AS n_links FROM links GROUP BY a) USING (doc_id)
"""

TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(content, '[.,;:!?\x0A-\x0D]')),
                              '[^\x20\x09]+') AS w
    FROM ({_CASE_FOLDED_SQL})
),
counts AS MATERIALIZED (
    SELECT lang, w, count(*) AS f
    FROM (SELECT lang, unnest([w[i:i + k - 1] FOR i IN range(1, len(w) - k + 2)]) AS w
          FROM pieces, range(1, 5) AS sizes(k))
    GROUP BY ALL
),
candidates AS MATERIALIZED (SELECT lang, w, f AS a FROM counts WHERE len(w) > 1 AND f >= 30),
inside AS (
    SELECT lang, w[i:j] AS w, max(a) AS longer
    FROM candidates, range(1, 4) AS firsts(i), range(2, 5) AS lasts(j)
    WHERE i < j AND j <= len(w) AND j - i + 1 < len(w) GROUP BY ALL
),
scored AS (
    SELECT c.lang, c.w, a, x.f AS l, y.f AS r, (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(w))) AS k FROM candidates) c
    JOIN counts x ON x.lang = c.lang AND x.w = c.w[:k]
    JOIN counts y ON y.lang = c.lang AND y.w = c.w[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.w ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM (SELECT *, array_to_string(w, ' ') AS phrase FROM scored LEFT JOIN inside USING (lang, w)
      WHERE 100 * coalesce(longer, 0) < 80 * a)
JOIN (SELECT lang, sum(len(w))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
