WITH verdict AS (
    SELECT
        count(*) AS total_checks,
        count(*) FILTER (passed) AS passed_checks,
        count(*) FILTER (NOT passed AND severity = 'ERROR') AS error_checks,
        count(*) FILTER (NOT passed AND severity = 'WARNING') AS warning_checks,
        coalesce(
            string_agg(DISTINCT table_name, ',' ORDER BY table_name) FILTER (NOT passed AND severity = 'ERROR'), ''
        ) AS blocking_tables
    FROM validate_star_schema
)
SELECT *, error_checks = 0 AS published, if(error_checks = 0, (SELECT count(*) FROM fact_sales), 0) AS published_lines
FROM verdict
