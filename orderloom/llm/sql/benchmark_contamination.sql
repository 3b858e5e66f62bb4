WITH texts AS (
    SELECT 'document' AS side, doc_id::VARCHAR AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT DISTINCT id AS item_id, least(len(words), 10) AS width, unnest([
        array_to_string(words[place:place + 9], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 9, 1))]) AS passage
    FROM worded WHERE side = 'item' AND len(words) > 0
), document_windows AS (
    SELECT id, width, unnest(generate_series(1, len(words) - width + 1)) AS start, unnest([
        array_to_string(words[place:place + width - 1], ' ')
        FOR place IN generate_series(1, len(words) - width + 1)]) AS passage
    FROM worded, (SELECT DISTINCT width FROM item_windows) WHERE side = 'document'
), hit_words AS (
    SELECT id, item_id, unnest(range(start, start + width)) AS place
    FROM document_windows JOIN item_windows USING (width, passage)
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hit_words GROUP BY id
)
SELECT id::BIGINT AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE side = 'document'
