-- Each dashboard view once for each distinct name that it selects.
SELECT DISTINCT view_id, opened_at AT TIME ZONE 'UTC' AS opened_at, hist_range,
       coalesce(nullif(metric_choice, ''), 'temperature_c') AS metric,
       unnest(selected_cities) AS location
FROM dashboard_views
