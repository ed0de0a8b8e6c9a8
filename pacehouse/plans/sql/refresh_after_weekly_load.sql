WITH loaded AS (SELECT * FROM ${upsert_staging_to_production})
SELECT
    view_name, activity_month, country, cells_per_degree, cell_y, cell_x,
    all_years, all_types, all_countries, activity_year, type, activity_count, athletes, avg_kudos
FROM (
    WITH activities AS (SELECT * FROM loaded)
    SELECT 'country' AS view_name, * FROM ${kudos_by_country_and_month}
    UNION ALL BY NAME
    SELECT 'map' AS view_name, * FROM ${kudos_map_tiles}
    UNION ALL BY NAME
    SELECT 'totals' AS view_name, location_country AS country, * FROM ${dashboard_totals}
)
