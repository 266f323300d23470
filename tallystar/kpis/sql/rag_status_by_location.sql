WITH locations AS (
    SELECT
        region_key,
        coalesce(sum(sales_amount), 0) AS revenue,
        coalesce(sum(gross_margin), 0) AS margin,
        sum(target_amount) AS target,
        count(DISTINCT order_id) AS orders,
        100 * sum(discount_pct) / count(discount_pct) AS discount
    FROM eligible_lines
    GROUP BY ALL
),
valued AS (
    SELECT
        *,
        CASE kpi_id
            WHEN 'KPI-001' THEN coalesce(revenue, 0)
            WHEN 'KPI-002' THEN if(revenue > 0, 10000 * margin / (100 * revenue), 0)
            WHEN 'KPI-004' THEN if(orders > 0, 100 * revenue / (100 * orders), 0)
            WHEN 'KPI-005' THEN if(target > 0, 10000 * revenue / (100 * target), 0)
            WHEN 'KPI-006' THEN coalesce(orders, 0)
            WHEN 'KPI-007' THEN discount
        END::DOUBLE AS value
    FROM kpi_thresholds
    LEFT JOIN locations USING (region_key)
    WHERE region_key IS NOT NULL AND kpi_id IN ('KPI-001', 'KPI-002', 'KPI-004', 'KPI-005', 'KPI-006', 'KPI-007')
),
tested AS (
    SELECT
        *,
        list_transform(
            [excellent, good, warning],
            lambda tier: NOT isnan(tier['value']) AND CASE tier['operator']
                WHEN '>=' THEN value >= tier['value']
                WHEN '<=' THEN value <= tier['value']
                WHEN '>' THEN value > tier['value']
                WHEN '<' THEN value < tier['value']
                WHEN '=' THEN value = tier['value']
            END
        ) AS met
    FROM valued
)
SELECT
    source_row,
    region_key,
    kpi_id,
    value,
    CASE
        WHEN coalesce(excellent, good, warning, critical) IS NULL THEN 'INFO'
        WHEN met[1] OR met[2] THEN 'GREEN'
        WHEN met[3] THEN 'AMBER'
        ELSE 'RED'
    END AS rag_status
FROM tested
