WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, list_distinct(
        [array_to_string(words[i + 1 : i + 3], ' ') FOR i IN range(greatest(len(words) - 2, sign(len(words))))]) AS items
    FROM split),
held AS (SELECT n, len(items) AS size, unnest(items) AS item FROM sets),
links AS (
    SELECT a.n AS a, b.n AS b FROM held a JOIN held b USING (item)
    GROUP BY a.n, b.n, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached(n, doc_id) AS (
    SELECT n, doc_id FROM sets UNION SELECT links.b, reached.doc_id FROM reached JOIN links ON links.a = reached.n)
SELECT sets.doc_id, len(items) AS n_shingles, (SELECT min(doc_id) FROM reached WHERE reached.n = sets.n) AS component_id
FROM sets
