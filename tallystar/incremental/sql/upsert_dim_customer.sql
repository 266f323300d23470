WITH stored AS (SELECT * EXCLUDE (source_row) FROM customer_members),
changes AS (
    (
        SELECT DISTINCT ON (customer_key) * EXCLUDE (is_delivery, source_row)
        FROM tidy_accounts
        WHERE is_delivery AND customer_key IS NOT NULL
        ORDER BY source_row DESC
    )
    EXCEPT
    SELECT * FROM stored
)
SELECT *, 'unchanged' AS action FROM stored ANTI JOIN changes USING (customer_key)
UNION ALL
SELECT *, if(customer_key IN (SELECT customer_key FROM stored), 'updated', 'inserted') FROM changes
