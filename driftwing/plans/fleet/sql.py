"""DuckDB reference queries that tests use to verify the results of this package's jobs."""

NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

DEPLOYMENT_VALIDATION = """
WITH checked AS (
    SELECT deployment, project, split_part(deployment, '-', 1) AS glider,
           split_part(deployment, '-', 2) AS day, try_cast(day[1:4] AS INT) AS y,
           regexp_full_match(day, '[0-9]{8}') AS name_ok,
           coalesce(project IN ('POLAR', 'UPWELL', 'HARBOR'), false) AS project_ok
    FROM deployments)
SELECT deployment, glider, name_ok, project_ok, name_ok AND project_ok AS valid,
       CASE WHEN NOT valid THEN NULL
            WHEN project != 'POLAR' THEN day[1:4]
            WHEN try_cast(day[5:6] AS INT) <= 7 THEN (y - 1) || '-' || day[3:4]
            ELSE y || '-' || right((y + 1)::VARCHAR, 2) END AS season,
       project || '/' || season || '/' || deployment AS folder
FROM checked"""

DEPLOYMENT_INSTRUMENTS = """
WITH items AS (
    SELECT deployment, platform, unnest(instruments) AS item,
           generate_subscripts(instruments, 1) AS position
    FROM deployments)
SELECT deployment, position, item.nc_var_name AS instrument,
       item.attrs['make_model'] AS make_model, item.attrs['serial_number'] AS serial_number,
       CASE WHEN regexp_full_match(item.attrs['calibration_date'], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(item.attrs['calibration_date'] AS DATE) END AS calibration_date,
       platform.id AS platform_id,
       coalesce(list_contains([trim(x, ' ') FOR x IN string_split(platform.instrument, ',')],
                              item.nc_var_name), false) AS on_platform,
       count(item.nc_var_name) OVER (PARTITION BY deployment, item.nc_var_name) > 1 AS name_repeated
FROM items"""

SENSOR_CATALOG = f"""
WITH parsed AS (
    SELECT *, coalesce(nc_var_name, lower(sensor)) AS variable,
           try_cast(attrs['valid_min'] AS DOUBLE) AS a, try_cast(attrs['valid_max'] AS DOUBLE) AS b,
           regexp_full_match(attrs['valid_min'], '{NUMBER}') AND isfinite(a)
           AND regexp_full_match(attrs['valid_max'], '{NUMBER}') AND isfinite(b) AS bounded
    FROM sensor_defs)
SELECT sensor, lower(sensor) AS sensor_key, variable,
       count(*) OVER (PARTITION BY variable) AS n_sharing,
       CASE coalesce(dtype, var_type) WHEN 'f4' THEN 'float' WHEN 'i1' THEN 'tinyint'
            WHEN 'i4' THEN 'int' WHEN 'S1' THEN 'string' ELSE 'double' END AS value_type,
       attrs['units'] AS units,
       CASE WHEN bounded THEN least(a, b) END AS valid_low,
       CASE WHEN bounded THEN greatest(a, b) END AS valid_high,
       CASE WHEN bounded THEN a > b END AS bounds_swapped
FROM parsed"""

CHOSEN_DEFINITIONS = f"""
SELECT sensor_key AS sensor, variable, units, valid_low, valid_high,
       coalesce(dtype, var_type) AS type_code
FROM ({SENSOR_CATALOG}) c JOIN sensor_defs d ON c.sensor = d.sensor
QUALIFY c.sensor = min(c.sensor) OVER (PARTITION BY sensor_key)"""

FOLDER_LISTING = """
WITH cuts AS (SELECT object_name, unnest(range(1, length(object_name) + 1)) AS n
              FROM store_objects),
below AS (SELECT object_name[1:n] AS folder_path, object_name[n + 1:] AS rest,
                 NOT suffix(object_name, '/') AS is_file
          FROM cuts WHERE object_name[n] = '/')
SELECT folder_path, count(*) FILTER (is_file AND NOT contains(rest, '/')) AS n_direct,
       count(DISTINCT split_part(rest, '/', 1)) FILTER (contains(rest, '/')) AS n_subfolders,
       count(*) FILTER (is_file) AS n_below
FROM below GROUP BY ALL"""

FOLDER_LAYOUT_CHECK = f"""
WITH expected AS (
    SELECT 'deployments/' || unnest(['POLAR/', 'UPWELL/', 'HARBOR/', 'cache/']) AS folder_path,
           NULL AS deployment
    UNION ALL
    SELECT 'deployments/' || folder
           || unnest(['/data/data-config/', '/data/binary/rt/', '/data/binary/delayed/']),
           deployment
    FROM ({DEPLOYMENT_VALIDATION}) WHERE valid)
SELECT folder_path, deployment, count(object_name) > 0 AS present,
       count(*) FILTER (NOT suffix(object_name, '/')) AS n_files
FROM expected LEFT JOIN store_objects ON starts_with(object_name, folder_path) GROUP BY ALL"""

EXTENSION_AUDIT = r"""
SELECT split_part(object_name, '/', 2) AS deployment,
       regexp_extract(object_name, '[^/](\.[^./]+)$', 1) AS extension, count(*) AS n_files,
       extension IN ('.cac', '.CAC', '.sbd', '.tbd', '.ad2') AS expected
FROM store_objects WHERE object_name LIKE 'dock/%/%' AND NOT suffix(object_name, '/')
GROUP BY 1, 2"""

REALTIME_FILE_SYNC = f"""
WITH routed AS (
    SELECT object_name AS source_name, deployment, size_bytes, updated_at,
           CASE WHEN lower(right(object_name, 4)) = '.cac' THEN 'cac'
                WHEN right(object_name, 4) IN ('.sbd', '.tbd') THEN 'stbd'
                WHEN right(object_name, 4) = '.ad2' THEN 'ad2' END AS file_group,
           'deployments/' || CASE file_group WHEN 'cac' THEN 'cache/'
                                  WHEN 'stbd' THEN folder || '/data/binary/rt/'
                                  WHEN 'ad2' THEN folder || '/sensors/nortek/data/in/rt/' END
                          || split_part(object_name, '/', 3) AS target_name
    FROM store_objects JOIN ({DEPLOYMENT_VALIDATION})
         ON deployment = split_part(object_name, '/', 2)
    WHERE valid AND regexp_full_match(object_name, 'dock/[^/]*/[^./][^/]*'))
SELECT source_name, deployment, file_group, target_name, r.size_bytes,
       CASE WHEN t.object_name IS NULL THEN 'new'
            WHEN t.size_bytes != r.size_bytes OR t.updated_at < r.updated_at THEN 'changed'
            ELSE 'same' END AS action
FROM routed r LEFT JOIN store_objects t ON t.object_name = target_name
WHERE file_group IS NOT NULL"""

CACHE_LOWERCASE_PLAN = r"""
WITH cache AS (
    SELECT *, translate(object_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                        'abcdefghijklmnopqrstuvwxyz') AS target_name
    FROM store_objects WHERE regexp_full_match(object_name, 'deployments/cache/[^/]*\.(cac|CAC)'))
SELECT c.object_name, target_name,
       CASE WHEN t.object_name IS NULL THEN 'copy'
            WHEN t.size_bytes != c.size_bytes THEN 'overwrite' ELSE 'skip' END AS action,
       suffix(c.object_name, '.CAC') AS remove_source
FROM cache c LEFT JOIN store_objects t ON t.object_name = target_name
WHERE regexp_matches(c.object_name, '[A-Z]')
  AND EXISTS (FROM cache WHERE suffix(object_name, '.CAC'))"""

OBJECT_MOVE_PLAN = """
WITH moves AS (
    SELECT object_name AS old_name,
           replace(replace(object_name, '/images/', '/images-ffPCG/'), '/output/', '/') AS new_name
    FROM store_objects
    WHERE starts_with(object_name, 'imagery-proc/')
      AND contains(object_name, '/shadowgraph/images/Dir') AND NOT contains(object_name, 'Dir016'))
SELECT *, CASE WHEN new_name IN (SELECT object_name FROM store_objects) THEN 'exists'
               WHEN old_name = min(old_name) OVER (PARTITION BY new_name) THEN 'move'
               ELSE 'clash' END AS status
FROM moves"""
