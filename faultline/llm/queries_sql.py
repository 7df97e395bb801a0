"""DuckDB reference SQL for the expected results of the corpus queries, excluding model-dependent columns."""

_LOWER_ASCII = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_TEXT = _LOWER_ASCII.format("coalesce(text, '')")
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BASE_PHRASE_MATCHES = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
phrases(label, phrase) AS (VALUES
    ('mit', ['under', 'the', 'mit', 'license']),
    ('apache-2', ['apache', 'license', 'version', '2']),
    ('cc-by-nc', ['cc', 'by', 'nc'])),
places AS (
    SELECT doc_id, label,
        unnest(list_filter(range(len(words)), lambda i: words[i + 1:i + len(phrase)] = phrase)) AS place
    FROM docs JOIN phrases ON list_has_all(words, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id) GROUP BY doc_id"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
placed AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM placed"""

EXACT_DUPLICATES = r"""
WITH docs AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM docs WINDOW same AS (PARTITION BY text)"""

MATCHING_URL_RULES = f"""
WITH urls AS (
    SELECT page_id, {_LOWER_ASCII.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules(domain, prefix) AS (VALUES
    ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/'))
SELECT page_id, host, path, arg_max(domain || prefix, len(domain || prefix)) AS rule
FROM urls LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
GROUP BY ALL"""

BENCHMARK_HITS = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item, least(len(words), 13) AS width, array_to_string(words[first:first + 12], ' ') AS phrase
    FROM items, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS starts(first) WHERE len(words) > 0),
doc_words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM doc_words),
phrases AS (
    SELECT doc_id, place, width, array_to_string(words[1:width], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS hit FROM phrases JOIN windows USING (width, phrase))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

NEAR_DUPLICATE_CLASSES = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
doc_words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM doc_words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 5, 0)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON node = one)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(node) AS component_id, doc_id = min(node) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id"""
