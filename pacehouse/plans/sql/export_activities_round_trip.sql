SELECT
    coalesce(
        strftime(start_date::DATE + (7 - dayofweek(start_date))::INTEGER, '%Y_%m_%d'), 'undated'
    ) || '_export_file.csv' AS export_name,
    * REPLACE (
        nullif(id, '') AS id,
        nullif(name, '') AS name,
        nullif(type, '') AS type,
        nullif(workout_type, '') AS workout_type,
        nullif(location_country, '') AS location_country,
        nullif(timezone, '') AS timezone,
        date_trunc('second', start_date) AS start_date
    )
FROM activities
