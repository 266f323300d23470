WITH fact_sales AS (SELECT * FROM clean_fact_sales),
stages (stage_number, stage, items, problems, fails) AS (
    SELECT
        1, 'transform', rows_written, rows_dropped,
        (SELECT count(full_date) FROM dim_date) > (SELECT count(full_date) FROM typed_calendar)
    FROM build_star_schema
    WHERE table_name = 'fact_sales'
    UNION ALL SELECT 2, 'validate', total_checks, error_checks, error_checks > 0 FROM ({publish_after_gate})
    UNION ALL SELECT 3, 'kpis', sum(row_count), 0, false FROM ({write_kpi_reports})
    UNION ALL SELECT 4, 'tests', count(*), count(*) FILTER (NOT passed), NOT bool_and(passed) FROM ({acceptance_checks})
),
judged AS (
    SELECT
        *,
        CASE
            WHEN stage_number > min(stage_number) FILTER (fails) OVER () THEN 'skipped'
            WHEN fails THEN 'failed'
            ELSE 'ok'
        END AS status,
        status = 'skipped' OR (fails AND stage = 'transform') AS is_blank
    FROM stages
)
SELECT
    stage_number, stage, status,
    if(is_blank, NULL, items)::BIGINT AS items,
    if(is_blank, NULL, problems)::BIGINT AS problems
FROM judged
