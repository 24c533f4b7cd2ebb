-- element order open
WITH t AS (SELECT regionid, list({'territoryid': TRY_CAST(trim(territoryid) AS BIGINT), 'territoryname': territoryname}
                                 ORDER BY TRY_CAST(trim(territoryid) AS BIGINT)) AS territories
           FROM territories GROUP BY regionid)
SELECT r.regionid, r.regionname, COALESCE(t.territories, []) AS territories
FROM regions r LEFT JOIN t ON r.regionid = t.regionid
