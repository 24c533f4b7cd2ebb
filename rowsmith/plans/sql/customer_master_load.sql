WITH good AS (SELECT line_no, string_split(value, ',') AS s, len(string_split(value, ',')) AS n FROM customer_lines
              WHERE len(string_split(value, ',')) >= 11 AND regexp_full_match(trim(string_split(value, ',')[1], ' '), 'C[0-9]{9}'))
SELECT trim(s[1], ' ') AS customerid, trim(array_to_string(s[2:n-9], ','), ' ') AS companyname, trim(s[n-8], ' ') AS contactname,
       trim(s[n-7], ' ') AS contacttitle, trim(s[n-6], ' ') AS address, trim(s[n-5], ' ') AS city, trim(s[n-4], ' ') AS region,
       trim(s[n-3], ' ') AS postalcode, trim(s[n-2], ' ') AS country, trim(s[n-1], ' ') AS phone, trim(s[n], ' ') AS fax
FROM good QUALIFY row_number() OVER (PARTITION BY trim(s[1], ' ') ORDER BY line_no DESC) = 1
