SELECT line_no, CAST(generate_subscripts(s, 1) AS INTEGER) AS position, unnest(s) AS field
FROM (SELECT line_no, string_split(value, ',') AS s FROM customer_lines)
