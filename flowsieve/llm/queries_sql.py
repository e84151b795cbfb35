"""Brute-force DuckDB equivalents of the corpus queries expressible in SQL, for small tables."""

EXACT_DUPLICATES = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_EMBEDDINGS = """
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
          AND len(list_filter(embedding, lambda x: x <> 0)) > 0
    ), links AS MATERIALIZED (
        SELECT a.vec_id, b.vec_id AS other
        FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
        WHERE CASE WHEN len(a.vector) = len(b.vector)
                   THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
    ), reached(vec_id, other) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION
        SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
    )
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
           min(other) AS component_id, vec_id = min(other) AS kept
    FROM reached GROUP BY vec_id
"""

NEAR_DUPLICATES = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), placed AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM split
    ), shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM placed QUALIFY place <= greatest(n_words - 4, 1)
    ), sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), overlap AS (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ), links AS MATERIALIZED (
        SELECT a.doc_id, other
        FROM overlap JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
    ), reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
    )
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""
