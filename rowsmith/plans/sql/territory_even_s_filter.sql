SELECT TRY_CAST(trim(territoryid) AS BIGINT) AS territoryid, territoryname, regionid
FROM territories
WHERE regionid IS NOT NULL AND ((regionid % 2) + 2) % 2 = 0 AND starts_with(territoryname, 'S')
