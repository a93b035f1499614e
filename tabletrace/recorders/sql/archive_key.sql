-- The name under which each run is archived.
SELECT DISTINCT plan_id,
       concat('logs/', replace(app_name, ' ', ''), '_', application_id, '_',
              strftime(ts, '%Y_%m_%d_%H_%M_%S_%g'), '.json') AS archive_key
FROM plan_runs
