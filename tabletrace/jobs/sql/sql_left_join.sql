-- The site name of every page view.
SELECT count_views AS "count", d_code, d_name AS domain
FROM page_views LEFT JOIN domain_codes ON domain_code = d_code
