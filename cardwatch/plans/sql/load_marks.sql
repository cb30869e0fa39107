SELECT n.table_name, coalesce((SELECT CAST(max(batch_date) AS TIMESTAMP) FROM chosen c WHERE c.feed = n.table_name), TIMESTAMP '1900-01-01') AS max_update_dt FROM (VALUES ('accounts'), ('blacklist'), ('cards'), ('clients'), ('terminals'), ('transactions')) n(table_name)
