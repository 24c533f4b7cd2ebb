WITH m AS (SELECT MIN(regionid) AS m FROM territories)
SELECT TRY_CAST(trim(territoryid) AS BIGINT) AS territoryid, territoryname, regionid,
       CASE WHEN m.m IS NOT NULL AND m.m <> 0
            THEN upper(CASE regionid WHEN 1 THEN 'North' WHEN 2 THEN 'South' ELSE 'No Region' END)
            ELSE CASE regionid WHEN 1 THEN 'North' WHEN 2 THEN 'South' ELSE 'No Region' END END AS regionname
FROM territories, m
