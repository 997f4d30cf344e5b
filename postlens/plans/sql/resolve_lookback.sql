-- First and last day each request searches.
SELECT request_id, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) - CASE interval_label WHEN 'Last 24h' THEN 0 WHEN 'Last 3 days' THEN 2 ELSE 6 END AS first_day, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS last_day FROM search_requests
