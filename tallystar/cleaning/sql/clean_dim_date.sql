SELECT * FROM typed_calendar
QUALIFY source_row = min(source_row) OVER (PARTITION BY date_key)
