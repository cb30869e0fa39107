"""File-arrival driven ingestion with Structured Streaming: each landed file
is consumed exactly once across stops and restarts, recorded by the
streaming checkpoint."""
