SELECT * EXCLUDE (run_at, page, fetched_at) FROM ${flattened_documents}
