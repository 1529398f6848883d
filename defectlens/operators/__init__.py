"""Generic DataFrame operators: deduplication, explode, aggregates, top-k,
prior-signal matching, keyed upsert and size-checked broadcast."""
