"""Reference DuckDB SQL queries for two of the corpus jobs, run against views of the corpus tables.

They are written for clarity rather than scale, and the tests compare each job's output against them.
"""

FILTER_INTERACTIONS = r"""
WITH split AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), verdicts AS (
    SELECT doc_id, part, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * list_unique(words) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM split
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5
), fates AS (
    SELECT part, filter_order, step::INTEGER AS step, filter_order[step] AS letter, failed,
        contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') = failed AS reached,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM verdicts, orders, generate_series(1, 5) AS steps(step)
), counts AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (reached AND NOT fails) AS kept,
        count(*) FILTER (reached AND fails) AS removed,
        count(*) FILTER (fails AND NOT reached) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (reached AND fails AND good) AS good_lost,
        count(*) FILTER (reached AND fails AND toxic) AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counts
"""

BENCHMARK_SEARCH = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT 'item', item_id, text FROM benchmark
), terms AS (
    SELECT kind, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf,
        sum(count(*)) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM terms
    WHERE kind = 'document'
    GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS size, sum(tf) AS total_length FROM postings
), contributions AS (
    SELECT doc_id, term, 100 - 25 + (25 * n * size) // total_length AS m,
        floor(1000 * ln((2 * size + 2) / (2 * df + 1)))::BIGINT * ((1000000000 * tf) // (1000 * tf + 12 * m)) AS points
    FROM postings, corpus
), scores AS (
    SELECT id AS item_id, doc_id, sum(points)::BIGINT AS score
    FROM terms JOIN contributions USING (term)
    WHERE kind = 'item'
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
"""
