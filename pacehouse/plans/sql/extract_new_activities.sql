SELECT * EXCLUDE (run_at, page, fetched_at, watermark, is_extracted)
FROM ${documents_at_watermark}
WHERE is_extracted
