-- The application and time that each run is stamped with.
SELECT DISTINCT plan_id,
       CASE WHEN replace(application, ' ', '') <> '' THEN application ELSE application_id END AS application,
       application_id, strftime(ts, '%Y-%m-%d %H:%M:%S.%g') AS run_timestamp, strftime(ts, '%Y%m%d') AS run_date
FROM plan_runs
