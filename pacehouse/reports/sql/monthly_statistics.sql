SELECT * EXCLUDE (avg_kudos, std_kudos) RENAME (avg_people_ran_with AS average_people_ran_with)
FROM ${build_monthly_summary}
ORDER BY activity_month NULLS LAST
