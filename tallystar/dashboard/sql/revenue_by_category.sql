WITH categories AS (
    SELECT category, coalesce(sum(sales_amount), 0)::DECIMAL(24, 2) AS revenue
    FROM eligible_lines
    LEFT JOIN product_members USING (product_key)
    GROUP BY category
)
SELECT (row_number() OVER (ORDER BY revenue DESC, category NULLS LAST))::INT AS position, * FROM categories
