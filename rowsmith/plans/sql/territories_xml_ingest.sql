SELECT territoryid, territoryname, regionid FROM territories
