-- Totals of busy pages per day and site name.
-- uses: filter_thresholds
SELECT view_hour::DATE AS view_date, d_name AS domain, count(*) AS n_rows,
       sum(count_views)::BIGINT AS total_views, sum(total_response_size)::BIGINT AS total_bytes
FROM filter_thresholds LEFT JOIN domain_codes ON domain_code = d_code
GROUP BY ALL
