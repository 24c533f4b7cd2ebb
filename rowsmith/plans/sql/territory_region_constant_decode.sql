SELECT TRY_CAST(trim(territoryid) AS BIGINT) AS territoryid, territoryname, regionid,
       CASE regionid WHEN 1 THEN 'North' WHEN 2 THEN 'South' ELSE 'No Region' END AS regionname
FROM territories
