-- The page views that are above both thresholds of a busy page.
SELECT * FROM page_views WHERE total_response_size > 1000 AND count_views > 10
