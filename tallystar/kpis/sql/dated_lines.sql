-- The eligible lines with their calendar attributes, null where the date key has no match.
SELECT line.*, full_date, year, quarter, month_number, month_name
FROM eligible_lines AS line
LEFT JOIN calendar_members USING (date_key)
