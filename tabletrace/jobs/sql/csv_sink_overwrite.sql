-- Busy pages with their sites, after CSV has turned empty text into nulls.
-- uses: left_join
SELECT "count", nullif(domain, '') AS domain, nullif(d_code, '') AS d_code FROM left_join
