SELECT source_row, sales_key, order_id, quantity, sales_amount, cogs, updated_at, gross_margin_pct, is_revenue_eligible
FROM clean_fact_sales
