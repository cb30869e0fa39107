SELECT CAST(b.date AS DATE) AS date, b.passport FROM blacklist_files b JOIN chosen c ON c.feed = 'blacklist' AND b.source_file = c.path WHERE c.batch_date = DATE '2026-03-20'
