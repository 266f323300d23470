SELECT
    source_row,
    region_key,
    nullif(regexp_replace(COLUMNS(['country', 'region', 'sub_region', 'city']), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ''),
    currency
FROM dim_region
