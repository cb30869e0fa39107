"""DataFrame operators of the warehouse: batching, staging, type-2 history,
fact loads, enrichment, event sequences and data-quality checks."""
