"""DuckDB reference queries, used by the tests to verify results that can be expressed in SQL."""

_LOWER_A_TO_Z = """
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

# Connected components of the symmetric edge list links(a, b), labeled by their minimum node id.
_COMPONENTS_CTE = """
    reach(node, other) AS (
        SELECT a, a FROM links UNION SELECT node, b FROM reach JOIN links ON other = a
    ),
    components AS (SELECT node, min(other) AS component_id FROM reach GROUP BY node)
"""

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON x.label = y.label AND x.vec_id <> y.vec_id
    WHERE CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) END >= 0.93
),
{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       coalesce(component_id, vec_id) AS component_id,
       coalesce(component_id = vec_id, true) AS kept
FROM embeddings LEFT JOIN components ON node = vec_id
"""

JACCARD_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_A_TO_Z}, '[^\x20\x09-\x0D]+') AS w FROM documents
),
placed AS (
    SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM split
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER t, lead(word, 2) OVER t) AS shingle
    FROM placed WINDOW t AS (PARTITION BY doc_id ORDER BY i) QUALIFY i <= greatest(n - 2, 1)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * shared >= 90 * (x.size + y.size - shared)
),
{_COMPONENTS_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(component_id, doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON node = doc_id
"""

BASE_LICENSE_PHRASES_SQL = rf"""
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id,
           regexp_extract_all({_LOWER_A_TO_Z}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
),
phrases(phrase, label) AS (VALUES
    (['under', 'the', 'mit', 'license'], 'mit'),
    (['apache', 'license', 'version', '2'], 'apache-2'),
    (['cc', 'by', 'nc'], 'cc-by-nc')
),
places AS (
    SELECT row, label, unnest(
        list_filter(range(len(w)), lambda i: w[i + 1 : i + len(phrase)] = phrase)) AS place
    FROM split JOIN phrases ON list_has_all(w, phrase)
)
SELECT doc_id, any_value(len(w)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (row) GROUP BY row, doc_id
"""

# DuckDB does not support Base32, so the digest is hex-encoded here.
ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
"""
