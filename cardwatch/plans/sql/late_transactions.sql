SELECT f.trans_id, f.trans_date, c.batch_date, CAST(date_diff('day', CAST(f.trans_date AS DATE), c.batch_date) AS INTEGER) AS days_late FROM fact f JOIN calendar c ON c.batch_order = f.load_order WHERE f.trans_date < CAST(c.batch_date AS TIMESTAMP)
