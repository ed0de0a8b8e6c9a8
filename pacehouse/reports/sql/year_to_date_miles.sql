WITH months AS (
    SELECT athlete_id, activity_month, coalesce(miles, 0) AS miles FROM ${athlete_monthly_summary}
)
SELECT
    own.*,
    sum(other.miles) FILTER (year(other.activity_month) = year(own.activity_month)) AS ytd_miles,
    coalesce(
        sum(other.miles) FILTER (year(other.activity_month) = year(own.activity_month) - 1), 0
    ) AS previous_ytd_miles
FROM months AS own
JOIN months AS other
    ON other.athlete_id = own.athlete_id
    AND month(other.activity_month) <= month(own.activity_month)
GROUP BY ALL
