SELECT
    export_date, athlete_id,
    count(good.line_id) AS loaded_rows,
    count(*) - count(good.line_id) AS rejected_rows,
    coalesce(sum(kudos_count), 0)::BIGINT AS total_kudos,
    max(start_date) AS last_start
FROM export_lines LEFT JOIN ${good_records} AS good USING (line_id, export_date, athlete_id)
GROUP BY ALL
