-- uses: document_words
WITH RECURSIVE placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM document_words
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place = 1 OR place + 3 <= n_words
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), members AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
