SELECT TRY_CAST(trim(territoryid) AS BIGINT) * 10 AS id10, upper(territoryname) AS name_upper, regionid
FROM territories WHERE regionid = 1
