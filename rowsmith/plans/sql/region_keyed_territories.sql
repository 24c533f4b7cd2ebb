-- element order open
SELECT regionid, {'territoryid': territoryid, 'territoryname': territoryname} AS value FROM territories
