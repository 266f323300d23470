WITH first_release AS (
    SELECT *
    FROM unoffending_lines
    WHERE sales_key IN (SELECT sales_key FROM fact_sales GROUP BY sales_key HAVING count(*) = 1)
),
sound_changes AS (
    WITH fact_sales AS (SELECT * FROM typed_lines WHERE updated_at IS NOT NULL)
    SELECT * FROM ({unoffending_lines})
),
winners AS (
    SELECT DISTINCT ON (sales_key) change.* EXCLUDE (source_row, received_at), stored.sales_key IS NULL AS is_new
    FROM sound_changes AS change
    LEFT JOIN first_release AS stored USING (sales_key)
    WHERE (stored.updated_at >= change.updated_at) IS NOT TRUE
    ORDER BY change.updated_at DESC, source_row DESC
),
second_release AS (
    SELECT * FROM first_release ANTI JOIN winners USING (sales_key) UNION ALL BY NAME SELECT * FROM winners
)
SELECT
    kpi_id,
    earlier.value AS previous_value,
    later.value,
    later.rag_status,
    (SELECT count(*) FROM winners WHERE is_new) AS inserted_lines,
    (SELECT count(*) FROM winners WHERE NOT is_new) AS updated_lines,
    (SELECT count(*) FROM sales_extract) - (SELECT count(*) FROM sound_changes) AS withheld_lines,
    (SELECT count(*) FROM second_release) AS published_lines
FROM (WITH fact_sales AS (SELECT * FROM first_release) SELECT * FROM ({kpi_scorecard})) AS earlier
JOIN (WITH fact_sales AS (SELECT * FROM second_release) SELECT * FROM ({kpi_scorecard})) AS later USING (kpi_id)
