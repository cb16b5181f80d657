"""DuckDB reference queries that provide the expected results for this package's job tests."""

from driftwing.plans.fleet.sql import DEPLOYMENT_VALIDATION
from driftwing.plans.imagery.settings import CONFIG_SETTINGS
from driftwing.plans.products.sql import CLEAN_SERIES, NAMED_SPANS


def _parse_time_at(position: str) -> str:
    time_str = f"substr(img_file, {position}, 15)"
    pattern = "[0-9]{8}-[0-9]{4}[0-5][0-9]"
    return f"""CASE WHEN regexp_full_match({time_str}, '{pattern}') AND {time_str} >= '0001'
                    THEN try_strptime({time_str}, '%Y%m%d-%H%M%S') END"""


_IMAGES = f"""
images AS (
    SELECT file_path, deployment, string_split(file_path, '/')[-1] AS img_file,
           min(img_file) OVER (PARTITION BY deployment) AS first_name
    FROM image_files WHERE suffix(file_path, '.jpg')),
by_first AS (SELECT *, nullif(strpos(first_name, ' '), 0) + 1 AS time_position,
                    {_parse_time_at("time_position")} AS img_dt FROM images),
by_own AS (SELECT *, {_parse_time_at("nullif(strpos(img_file, ' '), 0) + 1")} AS img_dt FROM images)"""


def _nearest(images_sql: str) -> str:
    """Build the `matched` CTE, joining each image to the delayed-mode row nearest in time."""
    return f"""
series AS (FROM ({CLEAN_SERIES}) WHERE data_mode = 'delayed'),
sides AS (
    SELECT i.*, CASE WHEN a.sample_time IS NULL OR img_dt - b.sample_time < a.sample_time - img_dt
                     THEN b.sample_time ELSE a.sample_time END AS sample_time
    FROM ({images_sql}) i
    ASOF LEFT JOIN series b ON i.deployment = b.deployment AND img_dt >= b.sample_time
    ASOF LEFT JOIN series a ON i.deployment = a.deployment AND img_dt <= a.sample_time),
matched AS (
    SELECT file_path, deployment, img_file, img_dt, sample_time AS glider_dt,
           floor((epoch_us(img_dt) - epoch_us(sample_time)) / 1e6) AS diff_dt_seconds,
           lat AS latitude, lon AS longitude, idepth AS depth, impitch AS pitch, imroll AS roll
    FROM sides LEFT JOIN series USING (deployment, sample_time))"""


IMAGE_METADATA = f"""
WITH {_IMAGES},
{_nearest("FROM by_first QUALIFY bool_and(img_dt IS NOT NULL) OVER (PARTITION BY deployment)")}
FROM matched WHERE glider_dt IS NOT NULL"""

IMAGE_METADATA_LENIENT = f"""
WITH {_IMAGES}, {_nearest("FROM by_own")}
SELECT file_path, deployment,
       CASE WHEN img_dt IS NULL THEN 'bad_name'
            WHEN deployment NOT IN (SELECT deployment FROM series) THEN 'no_data'
            ELSE 'ok' END AS status,
       img_dt, glider_dt, diff_dt_seconds, latitude, longitude, depth
FROM matched"""

IMAGE_PROFILE_COVERAGE = f"""
SELECT deployment, profile_name, 50 * floor(greatest(round(depth, 6), 0) / 50) AS band_top,
       count(*) AS n_images, min(img_dt) AS first_image, max(img_dt) AS last_image
FROM ({IMAGE_METADATA_LENIENT}) JOIN ({NAMED_SPANS}) USING (deployment)
WHERE depth IS NOT NULL AND data_mode = 'delayed' AND img_dt BETWEEN start_time AND end_time
GROUP BY ALL"""

IMAGE_NAME_AUDIT = f"""
WITH {_IMAGES}
SELECT deployment, count(*) AS n_images, count(DISTINCT length(img_file)) AS n_lengths,
       count(DISTINCT img_file) FILTER (copies > 1) AS n_repeated_names, first_name, time_position,
       count(*) - count(img_dt) AS n_unparsed
FROM (SELECT *, count(*) OVER (PARTITION BY deployment, img_file) AS copies FROM by_first)
GROUP BY ALL"""

IMAGE_NAME_LISTS = f"""
SELECT file_path, folder || '/sensors/' || cam_type || '/images.csv' AS list_path,
       string_split(file_path, '/')[-1] AS img_file,
       count(*) OVER (PARTITION BY list_path, img_file) AS name_count
FROM image_files JOIN ({DEPLOYMENT_VALIDATION}) USING (deployment)
WHERE valid AND cam_type IN ('glidercam', 'shadowgraph')"""

IMAGE_PREFIX_RENAME_PLAN = """
WITH parts AS (
    SELECT *, regexp_extract(file_path, '^(.*/)?GC[0-9]{2}( [^/]*)$', ['home', 'rest']) AS part
    FROM image_files),
moves AS (SELECT file_path, deployment,
                 part.home || split_part(deployment, '-', 1) || part.rest AS new_path
          FROM parts WHERE part.rest != '')
SELECT *, CASE WHEN new_path IN (SELECT file_path FROM image_files) THEN 'exists'
               WHEN file_path = min(file_path) OVER (PARTITION BY new_path) THEN 'rename'
               ELSE 'clash' END AS status
FROM moves"""

_SETTINGS_LINES = r"""
SELECT deployment, file_name, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS spot
FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS pieces FROM camera_configs)"""

CAMERA_SETTINGS_TIMELINE = rf"""
WITH lines AS (SELECT *, trim(regexp_replace(line, '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS squeezed
               FROM ({_SETTINGS_LINES})),
kept (deployment, turn, file_kind, file_name, spot, file_line) AS (
    SELECT deployment, 1, 'ma', file_name, spot, split_part(squeezed, '#', 1) FROM lines
    WHERE suffix(file_name, '_sample87.ma') AND starts_with(squeezed, 'b_arg')
    UNION ALL
    SELECT deployment, 2, 'cfg', file_name, spot, line FROM lines
    WHERE suffix(file_name, '_solocam.cfg') AND starts_with(line, '$,')
    UNION ALL
    SELECT deployment, 3, 'ini', file_name, spot, line FROM lines
    WHERE suffix(file_name, '_solocam.ini') AND contains(line, ':') AND contains(line, '_')
    UNION ALL
    SELECT deployment, 4, 'dat', file_name, min(spot), line FROM lines
    WHERE suffix(file_name, '_proglets.dat') AND contains(line, 'proglet') AND line NOT LIKE '%#%'
    GROUP BY deployment, file_name, line)
SELECT deployment,
       row_number() OVER (PARTITION BY deployment ORDER BY turn, file_name, spot) AS row_no,
       file_kind, file_name, file_line
FROM kept"""

CAMERA_CONFIG_TIMELINE = f"""
WITH files AS (
    SELECT deployment, file_name AS source, file_name[1:8] AS cfg_date,
           if(file_name[9] = 'T', file_name[10:15], '000000') AS cfg_time,
           flatten(list(regexp_extract_all(regexp_replace(line[3:], '[ "]', '', 'g'), '[^,]+')
                        ORDER BY spot)) AS pieces
    FROM ({_SETTINGS_LINES})
    WHERE regexp_full_match(file_name, '[0-9]{{8}}(T[0-9]{{6}})?_solocam[.]cfg')
      AND starts_with(line, '$,')
    GROUP BY ALL)
SELECT deployment,
       row_number() OVER (PARTITION BY deployment ORDER BY cfg_date, cfg_time, source) AS cfg_id,
       cfg_date, cfg_time, 'solocam.cfg' AS cfg_source,
       {", ".join(f"pieces[{i}] AS {name}" for i, name in enumerate(CONFIG_SETTINGS, start=1))}
FROM files WHERE len(pieces) = 30"""

IMAGE_CAMERA_SETTINGS = f"""
WITH {_IMAGES}
SELECT file_path, i.deployment, img_dt, cfg_id, exposure, iso, shutter_duration, timelapse_interval
FROM by_own i LEFT JOIN ({CAMERA_CONFIG_TIMELINE}) c
     ON i.deployment = c.deployment AND cfg_date || cfg_time <= strftime(img_dt, '%Y%m%d%H%M%S')
WHERE img_dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY cfg_id DESC) = 1"""
