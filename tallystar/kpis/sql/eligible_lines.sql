-- The order lines that count as revenue.
SELECT * FROM fact_sales WHERE order_status IS DISTINCT FROM 'Cancelled'
