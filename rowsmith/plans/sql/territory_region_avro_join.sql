SELECT CAST(r.regionid AS INTEGER) AS regionid, r.regionname, t.territoryid, t.territoryname AS territorydescription
FROM territories t JOIN regions r ON t.regionid = r.regionid
