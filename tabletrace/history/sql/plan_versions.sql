-- The versions of each dataset's logic, told apart by the set of all their JSON paths and values.
-- uses: readable_runs
WITH logic AS (
    SELECT plan_id, dataset, ts,
           json_object('steps', doc -> '$.operations.other', 'attributes', doc -> '$.attributes',
                       'expressions', doc -> '$.expressions') AS members
    FROM readable_runs
), described AS (
    SELECT plan_id, dataset, ts,
           md5(list([part.fullkey, part.type, part.atom::VARCHAR] ORDER BY part.fullkey)::VARCHAR) AS version
    FROM logic, json_tree(members) part
    WHERE part.type <> 'NULL' OR part.fullkey LIKE '%]' GROUP BY ALL
), versions AS (
    SELECT dataset, first(plan_id ORDER BY ts, plan_id) AS first_plan_id, count(*) AS n_runs,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM described GROUP BY dataset, version
)
SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY first_ts, first_plan_id))::INT AS version_no,
       first_plan_id, n_runs, first_ts, last_ts
FROM versions
