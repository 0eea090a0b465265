"""DuckDB SQL equivalents of the crawl log and text jobs. Queries expect views named after the input tables."""

from fieldbench.plans.common_sql import WHITESPACE_PATTERN

FETCH_REPORT_SQL = """
SELECT crawler, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS url_host, count(*) AS n_fetches,
    count(*) FILTER (http_status IS NULL) AS n_no_response, count(*) FILTER (http_status >= 400) AS n_http_error,
    count(*) FILTER (http_status < 400 AND coalesce(html, '') = '') AS n_empty,
    count(*) FILTER (http_status < 400 AND html <> '') AS n_usable,
    count(DISTINCT url) - count(DISTINCT url) FILTER (http_status < 400 AND html <> '') AS n_urls_lost
FROM fetched_pages
GROUP BY ALL
"""

URL_ROUTING_SQL = r"""
SELECT url, count(*) AS n_fetches, regexp_matches(url, '^https?://(stories|archive)\.example/') AS article_allowed,
    if(contains(url, 'archive.example'), url, 'https://archive.example/web/20141202/' || url) AS archive_url
FROM fetched_pages
GROUP BY url
"""

PLAIN_TEXT_SQL = rf"""
SELECT page_id,
    regexp_replace(regexp_replace(html, '<br>|<br/>|<li>', chr(10), 'g'), '<[^>\n]*>', '', 'g') AS stripped_text,
    trim(regexp_replace(coalesce(stripped_text, ''), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ') AS clean_text
FROM fetched_pages
"""

TEXT_SEARCH_SQL = f"""
WITH pieces AS MATERIALIZED (
    SELECT doc_id, coalesce(text, '') AS body, string_split(body, '') AS characters,
        [word FOR word IN regexp_split_to_array(body, '{WHITESPACE_PATTERN}+') IF word <> ''] AS words,
        [length(word) FOR word IN words] AS lengths
    FROM documents
)
SELECT doc_id, length(body)::INTEGER AS text_length, len(regexp_extract_all(body, 'in'))::INTEGER AS n_matches,
    (instr(body, 'in') - 1)::INTEGER AS first_match, contains(body, 'in') AS has_match,
    len(words)::INTEGER AS n_words, coalesce(array_to_string(list_reverse(words), ' '), '') AS reversed_words,
    words[list_position(lengths, list_max(lengths))] AS longest_word,
    len([w FOR w IN words IF string_split(w, '') = list_reverse(string_split(w, ''))])::INTEGER AS n_palindromes,
    coalesce(array_to_string(list_filter(characters, lambda c, i: i >= 6 AND i % 4 = 2), ''), '') AS stepped_slice,
    if(body = '', NULL, unicode(body)) AS first_code_point
FROM pieces
"""
