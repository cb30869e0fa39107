SELECT t.terminal_id, t.terminal_type, t.terminal_city, t.terminal_address, c.batch_date AS date FROM terminal_files t JOIN chosen c ON c.feed = 'terminals' AND t.source_file = c.path WHERE c.batch_date = DATE '2026-03-12'
