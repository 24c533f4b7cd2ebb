SELECT TRY_CAST(trim(t.territoryid) AS BIGINT) AS territoryid, t.territoryname, t.regionid,
       COALESCE(r.regionname, 'No Region') AS regionname
FROM territories t LEFT JOIN regions r ON t.regionid = r.regionid
