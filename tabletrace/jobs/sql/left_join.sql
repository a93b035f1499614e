-- Every busy page with the names of its site.
-- uses: filter_thresholds
SELECT domain_code AS site_code, page_title, count_views AS "count", d_code, d_name AS domain
FROM filter_thresholds LEFT JOIN domain_codes ON domain_code = d_code
