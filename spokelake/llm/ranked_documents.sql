WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), counted AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts)
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, (sum(tf) OVER (PARTITION BY id))::BIGINT AS n,
        count(*) OVER (PARTITION BY term) AS df
    FROM counted WHERE NOT is_item
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf)::BIGINT AS total_length FROM postings
), scores AS (
    SELECT item.id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 8 * (100 - 90 + (90 * n * documents) // total_length)))
    )::BIGINT AS score
    FROM (SELECT id, term FROM counted WHERE is_item) item JOIN postings USING (term), corpus
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
