SELECT CASE WHEN regionid IS NULL THEN 'None' WHEN ((regionid % 2) + 2) % 2 = 0 THEN 'Even' ELSE 'Odd' END AS tag,
       TRY_CAST(trim(territoryid) AS BIGINT) AS territoryid, territoryname, regionid
FROM territories
