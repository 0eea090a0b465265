"""Brute-force DuckDB reference queries for the corpus jobs whose results can be expressed in SQL."""

EMBEDDING_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id,
           strlen(payload) >= 1000 AND page_id < last_id AS is_revisit
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN last_id END AS refers_to
FROM payloads"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER fifty) AS content FROM words
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY place + 49 <= n_words
), repeats AS (
    SELECT doc_id, place, true AS is_start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), marked AS (
    SELECT doc_id, place, word,
           count(is_start) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS is_removed
    FROM words LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

_LOWERED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

PHRASE_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex({_LOWERED_TEXT}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), starts AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3 FROM pieces
), counts AS (
    SELECT lang, phrase, count(*) AS f FROM (
        SELECT lang, unnest(['', w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3]) AS phrase FROM starts
    ) WHERE phrase IS NOT NULL GROUP BY ALL HAVING f >= 10
), cuts AS (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS tail
    FROM (SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words, unnest([1, 2]) AS k FROM counts)
    WHERE k < len(words)
), longer AS (
    SELECT lang, part AS phrase, max(a) AS f FROM (SELECT lang, a, unnest([head, tail]) AS part FROM cuts) GROUP BY ALL
), scored AS (
    SELECT c.lang, c.phrase, a, h.f AS l, t.f AS r, total.f AS n,
           (1000000::HUGEINT * a * a // (h.f::HUGEINT * t.f))::BIGINT AS score
    FROM cuts c JOIN counts h ON h.lang = c.lang AND h.phrase = head
    JOIN counts t ON t.lang = c.lang AND t.phrase = tail JOIN counts total ON total.lang = c.lang AND total.phrase = ''
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored LEFT JOIN longer USING (lang, phrase) WHERE 100 * coalesce(f, 0) < 50 * a QUALIFY rank <= 2000"""

_TERMS_SQL = rf"unnest(regexp_extract_all({_LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_MATCHES_SQL = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL
), sizes AS (
    SELECT doc_id, count(*) OVER () AS n_docs, 25 + (75 * sum(tf) * n_docs) // sum(sum(tf)) OVER () AS m
    FROM postings GROUP BY doc_id
), weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT max(n_docs) FROM sizes) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings GROUP BY term
), scored AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS_SQL} AS term FROM (SELECT DISTINCT item_id, text FROM benchmark))
    JOIN weights USING (term) JOIN postings USING (term) JOIN sizes USING (doc_id) GROUP BY ALL HAVING score > 0
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored QUALIFY rank <= 10"""
