SELECT b.path, b.feed, b.batch_date, b.valid, b.chosen, CASE WHEN b.chosen THEN c.batch_order END AS batch_order FROM batches b LEFT JOIN calendar c USING (batch_date)
