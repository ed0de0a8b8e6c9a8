-- Every good export record as an activity row.
SELECT
    line_id, export_date,
    fields[1] AS id,
    fields[2] AS name,
    try_cast(fields[3] AS DOUBLE) AS distance,
    try_cast(fields[4] AS DOUBLE) AS moving_time,
    try_cast(fields[5] AS DOUBLE) AS elapsed_time,
    try_cast(fields[6] AS DECIMAL(10, 1)) AS total_elevation_gain,
    fields[7] AS type,
    fields[8] AS workout_type,
    fields[9] AS location_country,
    try_cast(fields[10] AS INTEGER) AS achievement_count,
    try_cast(fields[11] AS INTEGER) AS kudos_count,
    try_cast(fields[12] AS INTEGER) AS comment_count,
    try_cast(fields[13] AS INTEGER) AS athlete_count,
    try_cast(fields[14] AS DOUBLE) AS average_speed,
    try_cast(fields[15] AS DOUBLE) AS max_speed,
    try_cast(fields[16] AS DOUBLE) AS average_cadence,
    try_cast(fields[17] AS DOUBLE) AS average_temp,
    try_cast(fields[18] AS DOUBLE) AS average_heartrate,
    try_cast(fields[19] AS DOUBLE) AS max_heartrate,
    try_cast(fields[20] AS DOUBLE) AS suffer_score,
    try_cast(fields[21] AS TIMESTAMP) AS start_date,
    fields[22] AS timezone,
    try_cast(fields[23] AS DOUBLE) AS lat,
    try_cast(fields[24] AS DOUBLE) AS lng,
    athlete_id
FROM ${judged_records}
WHERE reason IS NULL
