SELECT t.territoryid, t.territoryname, t.regionid, r.regionname
FROM territories t JOIN regions r ON t.regionid = r.regionid
