WITH fed AS ${stream_upsert_production}
FROM (WITH activities AS (FROM fed) FROM ${build_monthly_summary})
