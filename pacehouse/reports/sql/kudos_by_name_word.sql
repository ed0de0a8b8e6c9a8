WITH runs AS (
    SELECT *, kudos_count - avg(kudos_count) OVER (PARTITION BY athlete_id) AS excess
    FROM activities
    WHERE type = 'Run' AND kudos_count IS NOT NULL
),
uses AS (
    -- DuckDB's lower() knows neither the final sigma nor the dot of a capital İ.
    SELECT
        athlete_id, kudos_count, excess,
        unnest(list_distinct(list_transform(
            regexp_extract_all(name, '[\p{L}\p{Nd}]+'),
            lambda w: lower(replace(regexp_replace(w, '(\pL)Σ$', '\1ς'), 'İ', 'i' || chr(775)))
        ))) AS word
    FROM runs
)
SELECT
    word,
    count(*) AS run_count,
    count(DISTINCT athlete_id) AS athletes,
    avg(kudos_count) AS avg_kudos,
    if(abs(avg(excess)) <= 1e-9, 0, avg(excess)) AS avg_excess
FROM uses
GROUP BY word
HAVING run_count >= 5
