SELECT path, feed, readable, size_bytes, modified_at FROM discovered
