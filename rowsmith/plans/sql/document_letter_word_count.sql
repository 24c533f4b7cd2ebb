WITH w AS (SELECT unnest(regexp_extract_all(text, '\p{L}+')) AS word FROM documents)
SELECT word, COUNT(*) AS count, word || ': ' || CAST(COUNT(*) AS VARCHAR) AS line FROM w GROUP BY word
