-- The type of every raw CSV column, per file and per feed.
-- uses: csv_fields
WITH files AS (
    SELECT file_path, pos, count(field) AS n, max(width) AS width FROM csv_fields WHERE line_no > 1 GROUP BY ALL
), feeds AS (
    SELECT feed, pos, max(width) AS width FROM csv_fields WHERE line_no > 1 GROUP BY ALL
)
SELECT file_path, pos, feed, field AS column_name, coalesce(files.n, 0) AS n_values,
       ['int', 'bigint', 'double', 'string'][coalesce(files.width, 4)] AS file_type,
       ['int', 'bigint', 'double', 'string'][coalesce(feeds.width, 4)] AS feed_type
FROM csv_fields LEFT JOIN files USING (file_path, pos) LEFT JOIN feeds USING (feed, pos)
WHERE line_no = 1
