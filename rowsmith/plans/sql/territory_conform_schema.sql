SELECT TRY_CAST(trim(territoryid) AS BIGINT) AS territoryid, territoryname AS territorydescription, regionid
FROM territories
