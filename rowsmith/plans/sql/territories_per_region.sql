SELECT r.regionid, r.regionname, COUNT(*) AS cnt
FROM territories t JOIN regions r ON t.regionid = r.regionid
GROUP BY r.regionid, r.regionname
