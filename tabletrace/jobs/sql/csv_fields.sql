-- The unquoted fields of every header and data line, each with the narrowest type that fits it.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:\\"|[^"])*"|[^,]*),', 1) AS raw
    FROM csv_lines WHERE line_no = 1 OR (line_no > 1 AND replace(line_text, ' ', '') <> '')
), listed AS (
    SELECT file_path, line_no, feed, generate_subscripts(raw, 1) - 1 AS pos, unnest(raw) AS text FROM split
)
SELECT file_path, line_no, feed, pos::INT AS pos,
       nullif(CASE WHEN text LIKE '"%"' THEN replace(text[2:-2], '\"', '"') ELSE text END, '') AS field,
       CASE WHEN field IS NULL THEN NULL
            WHEN regexp_full_match(field, '[+-]?[0-9]+') AND TRY_CAST(field AS INT) IS NOT NULL THEN 1
            WHEN regexp_full_match(field, '[+-]?[0-9]+') AND TRY_CAST(field AS BIGINT) IS NOT NULL THEN 2
            WHEN regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?') THEN 3
            ELSE 4 END AS width
FROM listed
