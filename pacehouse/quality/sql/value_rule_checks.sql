WITH verdicts AS (
    SELECT
        athlete_id,
        id IS NULL OR start_date IS NULL AS missing_key,
        least(distance, moving_time, total_elevation_gain) < 0 AS negative_measure,
        moving_time > elapsed_time AS moving_over_elapsed,
        average_heartrate > max_heartrate AS pulse_order,
        max_speed > 0 AND average_speed > max_speed AS speed_order,
        list_count([lat, lng]) = 1 OR lat NOT BETWEEN -90 AND 90 OR lng NOT BETWEEN -180 AND 180
            OR (lat = 0 AND lng = 0) AS bad_position
    FROM activities
),
offences AS (
    FROM verdicts UNPIVOT (offends FOR rule_name IN (COLUMNS(* EXCLUDE (athlete_id))))
    WHERE offends
),
rules (rule_name) AS (
    VALUES ('missing_key'), ('negative_measure'), ('moving_over_elapsed'), ('pulse_order'),
        ('speed_order'), ('bad_position')
)
SELECT
    rule_name,
    count(offends) AS failed_rows,
    count(DISTINCT athlete_id) AS failed_athletes,
    count(offends) / (SELECT nullif(count(*), 0) FROM activities) AS failed_share,
    failed_rows = 0 AS passed
FROM rules LEFT JOIN offences USING (rule_name)
GROUP BY rule_name
