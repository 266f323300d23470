-- Each customer's products before the cutoff, which offers are learned from, and after it.
SELECT created_at < '2023-07-01' AS is_earlier, customer_key, list(DISTINCT product_key) AS products
FROM eligible_lines
WHERE COLUMNS(['customer_key', 'product_key', 'created_at']) IS NOT NULL
GROUP BY ALL
