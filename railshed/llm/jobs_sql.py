"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_WORDS = r"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

EMBEDDING_NEIGHBOURS = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * CAST(x AS DOUBLE)) FOR x IN embedding] AS steps FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
    SELECT query_id, CAST(row_number() OVER best_first AS INT) AS rank, vec_id, score
    FROM (SELECT q.vec_id AS query_id, c.vec_id, CAST(list_dot_product(q.steps, c.steps) AS BIGINT) AS score
          FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id WHERE q.vec_id % 20 = 0)
    WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
    QUALIFY rank <= 20
"""

ARCHIVED_PAGES = """
    SELECT page_id, payload_bytes, payload_digest,
           if(payload_bytes >= 100 AND page_id > original, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', original, NULL) AS refers_to
    FROM (SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
                 min(page_id) OVER (PARTITION BY payload) AS original
          FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""

LANGUAGE_MODEL_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, unnest(words) AS w, generate_subscripts(words, 1) AS place FROM ({_WORDS})),
    trigrams AS (
        SELECT *, lag(w) OVER reading AS v, lag(w, 2) OVER reading AS u
        FROM tokens WINDOW reading AS (PARTITION BY doc_id ORDER BY place)),
    counted AS (
        SELECT doc_id, place,
               greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS c0,
               count(*) OVER (PARTITION BY w) - count(*) OVER (PARTITION BY w, doc_id) AS c1,
               count(v) OVER (PARTITION BY v, w) - count(v) OVER (PARTITION BY v, w, doc_id) AS c2,
               count(u) OVER (PARTITION BY u, v, w) - count(u) OVER (PARTITION BY u, v, w, doc_id) AS c3
        FROM trigrams),
    scored AS (
        SELECT doc_id, c1, least(place, 3) - sign(c1) - sign(c2) - sign(c3) AS backoffs,
               CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER reading WHEN c2 > 0 THEN c2 / lag(c1) OVER reading
                    ELSE greatest(c1, 1) / c0 END AS share
        FROM counted WINDOW reading AS (PARTITION BY doc_id ORDER BY place))
    SELECT doc_id, count(c1) AS n_words, count(*) FILTER (c1 = 0) AS n_unknown,
           CAST(coalesce(sum(backoffs), 0) AS BIGINT) AS n_backoffs,
           coalesce(sum(log10(share * pow(0.4, backoffs))), 0) AS log10_score,
           pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
    FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_LINKS = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', {", ".join(f"lead(w, {i}) OVER reading" for i in range(5))}) AS s
        FROM (SELECT doc_id, len(words) AS n, unnest(words) AS w, generate_subscripts(words, 1) AS place
              FROM ({_WORDS}))
        WINDOW reading AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 4, 1)),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.s = b.s AND a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
           (SELECT min(other) FROM reached r WHERE r.doc_id = d.doc_id) AS component_id,
           (SELECT count(*) FROM links l WHERE l.doc_id = d.doc_id) AS n_links
    FROM documents d
"""

NEAR_DUPLICATE_GROUPS = f"SELECT * EXCLUDE (n_links) FROM ({NEAR_DUPLICATE_LINKS})"

EXACT_DUPLICATE_GROUPS = r"""
    SELECT doc_id, first(doc_id) OVER (PARTITION BY bare ORDER BY n_chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256
    FROM (SELECT doc_id, length(coalesce(text, '')) AS n_chars,
                 regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
          FROM documents)
"""
