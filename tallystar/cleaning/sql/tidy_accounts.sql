-- The stored accounts and the later deliveries, cleaned by the same rules.
WITH accounts AS (
    SELECT false AS is_delivery, * FROM dim_customer
    UNION ALL
    SELECT true, * EXCLUDE (file_name, is_malformed) FROM parse_customer_csv
)
SELECT * REPLACE (
    nullif(
        array_to_string(
            list_transform(
                regexp_extract_all(
                    regexp_replace(customer_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
                    '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'
                ),
                lambda run: upper(run[1]) || lower(run[2:])
            ),
            ''
        ),
        ''
    ) AS customer_name,
    CASE lower(segment)
        WHEN 'enterprise' THEN 'Enterprise'
        WHEN 'mid-market' THEN 'Mid-Market'
        WHEN 'smb' THEN 'SMB'
        WHEN 'startup' THEN 'Startup'
        ELSE segment
    END AS segment,
    TRY_CAST(regexp_extract(acquisition_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS acquisition_date,
    (lower(trim(is_active, ' ')) IN ('false', 'f', 'no', 'n', '0')) IS NOT TRUE AS is_active
)
FROM accounts
