WITH f AS (SELECT file_name, string_split(value, ',') AS s FROM customer_lines)
SELECT file_name, CASE WHEN len(s) <> 11 THEN 'field_count' ELSE 'bad_id' END AS reason, COUNT(*) AS lines
FROM f
WHERE len(s) <> 11 OR NOT regexp_full_match(s[1], 'C[0-9]{9}')
GROUP BY 1, 2
