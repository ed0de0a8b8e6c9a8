WITH records AS ${good_records},
batches AS (
    SELECT
        export_date,
        count(*) FILTER (reason IS NULL) AS good_records,
        count(reason) AS bad_records
    FROM ${judged_records}
    GROUP BY ALL
),
repeats AS (SELECT export_date, id FROM records GROUP BY export_date, id HAVING count(*) > 1),
kudos AS (SELECT export_date, avg(kudos_count) AS batch_kudos FROM records GROUP BY ALL),
duplicates AS (SELECT export_date, count(*) AS repeated FROM repeats GROUP BY ALL)
SELECT
    batches.*,
    coalesce(repeated, 0) AS duplicate_ids,
    abs(good_records - count_mean) / nullif(count_std, 0) AS count_z,
    abs(batch_kudos - kudos_mean) / nullif(kudos_std, 0) AS kudos_z,
    if(duplicate_ids = 0, 0, 1) + if(count_z <= 1.645, 0, 1) + if(kudos_z <= 1.645, 0, 1)
        AS failed_checks
FROM batches
LEFT JOIN kudos USING (export_date)
LEFT JOIN duplicates USING (export_date)
JOIN ${weekly_baseline} ON true
