SELECT concat_ws(',',
  CASE WHEN territoryid IS NULL THEN '' WHEN regexp_matches(territoryid, '[,"\r\n]') THEN '"' || replace(territoryid, '"', '""') || '"' ELSE territoryid END,
  CASE WHEN territoryname IS NULL THEN '' WHEN regexp_matches(territoryname, '[,"\r\n]') THEN '"' || replace(territoryname, '"', '""') || '"' ELSE territoryname END,
  COALESCE(CAST(regionid AS VARCHAR), '')) AS value
FROM territories
