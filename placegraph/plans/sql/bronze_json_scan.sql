SELECT * FROM bronze_shows WHERE snapshot_date = (SELECT max(snapshot_date) FROM bronze_shows)
