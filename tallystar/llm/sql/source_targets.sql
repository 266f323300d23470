-- Each document's size and its source's target. Sources reach their limit in order of size per weight,
-- and the words per weight are the most that any number of full sources leaves to the others.
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
),
weighted AS (
    SELECT
        source,
        sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized
    GROUP BY source
),
levelled AS (
    SELECT
        *,
        (sum(source_size) OVER () - 3 * (sum(source_size) OVER filling - source_size))
            / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS words_per_weight
    FROM weighted
    WINDOW filling AS (ORDER BY source_size / weight, source)
)
SELECT
    doc_id, size, source_size,
    least(3 * source_size, weight * (SELECT max(words_per_weight) FROM levelled)) AS target
FROM sized
JOIN levelled ON sized.source IS NOT DISTINCT FROM levelled.source
