-- The counters of all page views under the page-view job's names.
SELECT domain_code AS site_code, count_views AS "count", total_response_size FROM page_views
