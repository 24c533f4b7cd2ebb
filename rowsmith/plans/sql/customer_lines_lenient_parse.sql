WITH f AS (SELECT line_no, list_transform(string_split(value, ','), lambda x: trim(x, ' ')) AS s FROM customer_lines)
SELECT line_no, s[1] AS customerid, s[2] AS companyname, s[3] AS contactname, s[4] AS contacttitle, s[5] AS address,
       s[6] AS city, s[7] AS region, s[8] AS postalcode, s[9] AS country, s[10] AS phone, s[11] AS fax
FROM f WHERE len(s) >= 11 AND regexp_full_match(s[1], 'C[0-9]{9}')
