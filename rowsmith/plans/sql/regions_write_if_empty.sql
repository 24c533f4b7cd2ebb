SELECT regionid, regionname FROM regions
