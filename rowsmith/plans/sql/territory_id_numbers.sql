SELECT territoryid, TRY_CAST(trim(territoryid) AS BIGINT) AS id_number FROM territories
