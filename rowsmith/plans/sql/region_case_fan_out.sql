SELECT 'lower' AS branch, regionid * 100 AS id, lower(regionname) AS name FROM regions
UNION ALL
SELECT 'upper', regionid * 10, upper(regionname) FROM regions
