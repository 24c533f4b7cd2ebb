SELECT line_no, value FROM customer_lines
WHERE value <> (SELECT value FROM customer_lines ORDER BY line_no LIMIT 1)
