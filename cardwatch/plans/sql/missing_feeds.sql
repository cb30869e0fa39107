SELECT d.batch_date, f.feed, c.path AS source_file, c.path IS NOT NULL AS has_file FROM (SELECT CAST(range AS DATE) AS batch_date FROM range(DATE '2026-03-01', DATE '2026-04-01', INTERVAL 1 DAY)) d CROSS JOIN (VALUES ('transactions'), ('blacklist'), ('terminals')) f(feed) LEFT JOIN chosen c ON c.batch_date = d.batch_date AND c.feed = f.feed
