"""Unoptimised DuckDB SQL reference implementations of some corpus queries, used by tests to verify results."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(if(len(words) = 0, 0, greatest(len(words) - 4, 1))),
        lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS shingles
    FROM worded
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reach.doc_id, links.partner FROM reach JOIN links ON links.doc_id = reach.reached
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id
FROM sets JOIN reach USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(lower(coalesce(text, '')), '[\pL\pM\pN]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)
), sets AS (
    SELECT is_item, id, list_distinct(list_transform(
        range(len(words) - width + 1), lambda i: array_to_string(words[i + 1:i + width], ' '))) AS shingles
    FROM worded JOIN (SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE is_item AND len(words) > 0)
        ON NOT is_item OR width = least(len(words), 5)
), postings AS (
    SELECT is_item, id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), matches AS (
    SELECT doc.id AS doc_id, item.id AS item_id, count(*) AS n_shared, count(*) / item.size AS containment
    FROM postings doc JOIN postings item USING (shingle)
    WHERE item.is_item AND NOT doc.is_item
    GROUP BY doc.id, item.id, item.size
    HAVING 2 * count(*) >= item.size
)
SELECT doc_id,
       count(n_shared) > 0 AS contaminated,
       count(n_shared) AS n_items,
       coalesce(max(containment), 0) AS max_containment,
       coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS items
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest([1, 2, 3, 4]) AS width FROM pieces
), occurrences AS (
    SELECT lang, unnest(list_transform(range(len(words) - width + 1), lambda i: words[i + 1:i + width])) AS words
    FROM worded
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 30
), inner_phrases AS (
    SELECT lang, a, len(words) AS width, unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS words
    FROM candidates
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates c
    WHERE NOT EXISTS (
        FROM inner_phrases i
        WHERE i.lang = c.lang AND i.words = c.words AND i.width > len(c.words) AND 100 * i.a >= 80 * c.a)
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
           (2000000 * a::HUGEINT // (head.f + rest.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[1:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
