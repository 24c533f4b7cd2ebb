-- element order open
SELECT CASE WHEN length(trim(territoryname, ' ')) > 0 THEN upper(substr(trim(territoryname, ' '), 1, 1)) END AS initial,
       list({'territoryid': territoryid, 'territoryname': territoryname, 'regionid': regionid}) AS records
FROM territories GROUP BY 1
