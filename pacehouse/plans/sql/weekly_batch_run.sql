WITH loaded AS ${production_after_weekly_job}
FROM (WITH activities AS (FROM loaded) FROM ${build_monthly_summary})
