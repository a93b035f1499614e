-- Per job, how many written columns each trace follows to a file.
-- uses: readable_runs, column_lineage, column_lineage_full
WITH traced AS (
    SELECT plan_id, pos, count(*) AS n_rows, count(source_dataset) AS n_files
    FROM column_lineage_full GROUP BY ALL
)
SELECT app_name, count(DISTINCT plan_id) AS n_runs, count(traced.pos) AS n_columns,
       count(source_dataset) AS n_direct, count(*) FILTER (n_files > 0) AS n_full,
       count(*) FILTER (n_rows > 1) AS n_several, n_direct / nullif(n_columns, 0) AS direct_share
FROM readable_runs LEFT JOIN traced USING (plan_id) LEFT JOIN column_lineage USING (plan_id, pos)
GROUP BY app_name
