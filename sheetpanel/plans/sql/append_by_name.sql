SELECT * FROM wide_legacy UNION ALL BY NAME SELECT * FROM wide_recent
