SELECT * FROM forestry_stats
