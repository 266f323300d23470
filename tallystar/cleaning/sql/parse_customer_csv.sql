WITH split AS (
    SELECT
        source_row,
        file_name,
        NOT regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",]*),){1,8}') AS is_malformed,
        list_transform(
            regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        ) AS texts,
        list_transform(
            texts,
            lambda text:
                if(is_malformed OR text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, text)
        ) AS fields
    FROM customer_csv_records
    QUALIFY source_row > min(source_row) OVER (PARTITION BY file_name) AND record_text <> ''
)
SELECT
    source_row,
    file_name,
    is_malformed,
    TRY_CAST(regexp_extract(fields[1], '^\d{1,18}$') AS BIGINT) AS customer_key,
    fields[2] AS customer_id,
    fields[3] AS customer_name,
    fields[4] AS segment,
    fields[5] AS industry,
    fields[6] AS email,
    fields[7] AS acquisition_date,
    fields[8] AS is_active
FROM split
