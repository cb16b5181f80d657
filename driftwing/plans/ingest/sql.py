"""DuckDB reference queries that provide the expected results for this package's job tests."""

from driftwing.functions.sql import CONDUCTIVITY_RATIO, DENSITY, SALINITY, SOUND_SPEED
from driftwing.operators.sql import finite, interpolated
from driftwing.plans.fleet.sql import CHOSEN_DEFINITIONS, NUMBER


def _parsed(table: str) -> str:
    """Build the `tags`, `readable`, `data` and `good` CTEs over a table of sensor text files."""
    return rf"""
texts AS (SELECT file_path, regexp_split_to_array(file_text, '\r?\n') AS pieces FROM {table}),
pieces AS (SELECT file_path, generate_subscripts(pieces, 1) AS spot,
                  regexp_extract_all(unnest(pieces), '[^ \t]+') AS f FROM texts),
lines AS (SELECT file_path, f, row_number() OVER (PARTITION BY file_path ORDER BY spot) AS n
          FROM pieces WHERE len(f) > 0),
placed AS (SELECT *, n - min(n) FILTER (NOT suffix(f[1], ':')) OVER (PARTITION BY file_path) AS k
           FROM lines),
tags AS (SELECT file_path,
                first(f[2] ORDER BY n) FILTER (f[1] = 'full_filename:') AS full_filename,
                first(f[2] ORDER BY n) FILTER (f[1] = 'filename_extension:') AS file_type,
                first(f[2] ORDER BY n) FILTER (f[1] = 'sensor_list_crc:') AS crc
         FROM placed WHERE k IS NULL OR k < 0 GROUP BY ALL),
labels AS (SELECT file_path, any_value([lower(x) FOR x IN f]) FILTER (k = 0) AS names,
                  any_value(f) FILTER (k = 1) AS units, any_value(f) FILTER (k = 2) AS sizes
           FROM placed WHERE k BETWEEN 0 AND 2 GROUP BY ALL),
readable AS (SELECT labels.*, deployment, data_mode FROM labels JOIN {table} USING (file_path)
             WHERE len(units) = len(names) AND len(sizes) = len(names)
               AND len(list_distinct(names)) = len(names)),
data AS (SELECT readable.*, k - 2 AS row_no, array_to_string(f, ' ') AS line,
                [try_cast(nullif(x, 'NaN') AS DOUBLE) FOR x IN f] AS readings,
                len(f) = len(names) AND list_bool_and([
                    x = 'NaN' OR regexp_full_match(x, '{NUMBER}')
                                 AND isfinite(try_cast(x AS DOUBLE)) FOR x IN f]) AS is_good
         FROM placed JOIN readable USING (file_path) WHERE k > 2),
good AS (FROM data WHERE is_good)"""


def sensor(name: str) -> str:
    """Return a SQL expression for a sensor's value in a row of the `good` CTE."""
    return f"readings[list_position(names, '{name}')]"


def clock_to_timestamp(seconds: str) -> str:
    """Return a SQL expression converting epoch seconds to a timestamp (null if out of range)."""
    valid_seconds = f"CASE WHEN {seconds} BETWEEN 0 AND 2147483647 THEN {seconds} END"
    return f"make_timestamp(round({valid_seconds} * 1e6)::BIGINT)"


def _gps_fix_degrees(name: str) -> str:
    abs_value = f"abs({sensor(name)})"
    return f"""CASE WHEN abs({sensor("m_gps_lat")}) <= 9000 AND abs({sensor("m_gps_lon")}) <= 18000
        THEN sign({sensor(name)}) * (floor({abs_value} / 100) + fmod({abs_value}, 100) / 60) END"""


def _sensor_columns(names: str) -> str:
    return ", ".join(f"{sensor(name)} AS {name}" for name in names.split())


PARSED_MERGED_FILES = f"""{_parsed("dba_files")},
timed AS (SELECT *, {clock_to_timestamp(sensor("m_present_time"))} AS sample_time
          FROM good WHERE {sensor("m_present_time")} > 0 AND sample_time IS NOT NULL
          QUALIFY row_no = max(row_no) OVER (PARTITION BY file_path, sample_time))"""

RAW_FILE_ROLES = """
SELECT file_path, deployment, data_mode, arrived_at,
       CASE WHEN contains('smdSMD', file_path[-3]) THEN 'flight' ELSE 'science' END AS file_role,
       file_path[:-4] || translate(file_path[-3], 'smdSMDtneTNE', 'tneTNEsmdSMD')
           || file_path[-2:] AS partner
FROM segment_files WHERE regexp_matches(file_path, '[.]([smdtne]bd|[SMDTNE]BD)$')"""

PARSED_RAW_FILES = f"""{_parsed("segment_files")},
roles AS ({RAW_FILE_ROLES}),
flights AS (
    SELECT file_path, deployment, data_mode, partner,
           CASE WHEN full_filename IS NULL OR file_path NOT IN (SELECT file_path FROM readable)
                THEN 'skipped'
                WHEN partner IN (SELECT file_path FROM readable) THEN 'merged'
                ELSE 'flight_only' END AS status,
           replace(lower(full_filename), '-', '_') || '_' || lower(file_path[-3:]) || '.dat' AS name
    FROM roles LEFT JOIN tags USING (file_path) WHERE file_role = 'flight'),
outputs AS (
    SELECT *, CASE WHEN status != 'skipped' THEN name END AS output_name,
           status != 'skipped' AND file_path = max(file_path)
               OVER (PARTITION BY deployment, data_mode, output_name) AS kept
    FROM flights),
merged AS (
    SELECT o.file_path AS flight_path, o.deployment, o.data_mode, output_name, kept,
           file_role, row_no, names, readings,
           CASE file_role WHEN 'flight' THEN {sensor("m_present_time")}
                ELSE {sensor("sci_m_present_time")} END AS clock_seconds
    FROM (SELECT *, unnest([file_path, partner]) AS source,
                 unnest(['flight', 'science']) AS file_role
          FROM outputs WHERE status != 'skipped') o
    JOIN good ON good.file_path = o.source)"""

SEGMENT_CONVERT_MERGE = f"""
WITH {PARSED_RAW_FILES}
SELECT o.file_path, o.deployment, o.data_mode, status, o.output_name,
       count(*) FILTER (file_role = 'flight') AS flight_rows,
       count(*) FILTER (file_role = 'science') AS science_rows, o.kept
FROM outputs o LEFT JOIN merged ON flight_path = o.file_path GROUP BY ALL"""

CONVERSION_AUDIT = f"""
WITH {PARSED_RAW_FILES}
SELECT deployment, data_mode, count(*) AS n_found,
       count(*) FILTER (status != 'skipped') AS n_converted,
       count(*) FILTER (status = 'merged') AS n_merged
FROM flights GROUP BY ALL"""

SEGMENT_PAIRING = f"""
WITH {PARSED_RAW_FILES}
SELECT a.file_path, a.file_role, b.file_path AS partner_path,
       CASE WHEN b.file_path IS NULL THEN if(a.file_role = 'flight', 'waiting', 'orphan')
            WHEN status = 'merged' THEN 'purgeable' ELSE 'failed' END AS state
FROM roles a LEFT JOIN roles b ON b.file_path = a.partner
LEFT JOIN flights f ON f.file_path = if(a.file_role = 'flight', a.file_path, a.partner)"""

SEGMENT_MERGED_READINGS = f"""
WITH {PARSED_RAW_FILES}
SELECT flight_path,
       row_number() OVER (PARTITION BY flight_path
                          ORDER BY clock_seconds NULLS LAST, file_role, row_no) AS line_no,
       file_role, clock_seconds, {_sensor_columns("m_depth m_pitch sci_water_temp sci_water_cond")}
FROM merged"""

SEGMENT_CACHE_CHECK = f"""
WITH {PARSED_RAW_FILES},
cache AS (SELECT object_name[19:] AS name FROM store_objects
          WHERE starts_with(object_name, 'deployments/cache/'))
SELECT file_path, replace(lower(full_filename), '-', '_') AS segment, file_type, lower(crc) AS crc,
       CASE WHEN crc IS NULL THEN 'no_tag'
            WHEN lower(crc) || '.cac' IN (FROM cache) THEN 'present'
            WHEN lower(crc) || '.cac' IN (SELECT lower(name) FROM cache WHERE name NOT LIKE '%/%')
            THEN 'wrong_case' ELSE 'missing' END AS cache_state
FROM segment_files LEFT JOIN tags USING (file_path)"""

DBA_STAGE_LOAD = f"""
WITH {PARSED_MERGED_FILES}
SELECT file_path, row_no, deployment, data_mode,
       {clock_to_timestamp(sensor("m_present_time"))} AS sample_time,
       {_sensor_columns("m_depth m_heading m_pitch m_roll m_gps_lat m_gps_lon")},
       {_sensor_columns("sci_water_cond sci_water_temp sci_water_pressure")},
       list_count(readings) AS n_values
FROM good"""

DBA_REJECTED_INPUT = f"""
WITH {PARSED_MERGED_FILES}
SELECT file_path, deployment, data_mode, row_no, line, 'bad_line' AS reason
FROM data WHERE NOT is_good
UNION ALL
SELECT file_path, deployment, data_mode, NULL, NULL, 'unreadable_file'
FROM dba_files ANTI JOIN readable USING (file_path)"""

_READINGS = """
FROM (SELECT file_path, row_no, unnest(names) AS sensor, unnest(units) AS unit,
             unnest(readings) AS reading FROM good)
WHERE reading IS NOT NULL"""
DBA_PARSE_LONG = f"WITH {PARSED_MERGED_FILES} {_READINGS}"

DBA_SENSOR_INVENTORY = f"""
WITH {PARSED_MERGED_FILES},
named AS (SELECT file_path, deployment, data_mode, unnest(names) AS sensor FROM readable),
totals AS (SELECT deployment, data_mode, count(*) AS n_all FROM readable GROUP BY ALL)
SELECT deployment, data_mode, sensor, count(DISTINCT file_path) AS n_files,
       any_value(n_all) - n_files AS n_files_without, count(reading) AS n_values,
       count(variable) > 0 AS defined, coalesce(any_value(variable), sensor) AS variable
FROM named JOIN totals USING (deployment, data_mode)
LEFT JOIN ({_READINGS}) USING (file_path, sensor)
LEFT JOIN ({CHOSEN_DEFINITIONS}) USING (sensor)
GROUP BY 1, 2, 3"""

TRACK_OF_PARSED = f"""
SELECT *, {interpolated("latitude", "file_path")} AS ilatitude,
       {interpolated("longitude", "file_path")} AS ilongitude
FROM (SELECT file_path, sample_time, {_gps_fix_degrees("m_gps_lat")} AS latitude,
             {_gps_fix_degrees("m_gps_lon")} AS longitude FROM timed)"""
GPS_DECIMAL_TRACK = f"WITH {PARSED_MERGED_FILES} {TRACK_OF_PARSED}"

WATER_OF_PARSED = f"""WITH
inputs AS (SELECT file_path, row_no, {sensor("sci_water_cond")} / 4.2914 AS r,
                  {sensor("sci_water_temp")} AS t, {sensor("sci_water_pressure")} AS p,
                  avg({_gps_fix_degrees("m_gps_lat")}) OVER (PARTITION BY file_path) AS lat FROM good),
ratios AS (SELECT *, {CONDUCTIVITY_RATIO} AS rt FROM inputs WHERE r + t + p IS NOT NULL),
salted AS (SELECT *, CASE WHEN r > 0 AND {SALINITY} BETWEEN 2 AND 42 THEN {SALINITY} END AS s,
                  (1 - 0.00592 - 0.00525 * pow(sin(radians(lat)), 2)) * p - 2.21e-6 * p * p AS z
           FROM ratios)
SELECT file_path, row_no, {finite("z")} AS depth, s AS salinity, {finite(DENSITY)} AS density,
       {finite(SOUND_SPEED)} AS sound_speed
FROM salted"""
CTD_DERIVED_VARIABLES = f"WITH {PARSED_MERGED_FILES} FROM ({WATER_OF_PARSED})"

PROFILE_DETECTION = f"""
WITH {PARSED_MERGED_FILES},
depths AS (SELECT file_path, sample_time, {sensor("m_depth")} AS z FROM timed WHERE z IS NOT NULL),
smooth AS (SELECT file_path, sample_time, if(count(*) OVER w = 5, median(z) OVER w, z) AS z
           FROM depths WINDOW w AS (PARTITION BY file_path ORDER BY sample_time
                                    ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)),
steps AS (SELECT *, lag(sample_time) OVER w AS previous, nullif(sign(z - lag(z) OVER w), 0) AS d
          FROM smooth WINDOW w AS (PARTITION BY file_path ORDER BY sample_time)),
carried AS (SELECT *, last_value(d IGNORE NULLS) OVER w AS direction, row_number() OVER w AS n
            FROM steps WINDOW w AS (PARTITION BY file_path ORDER BY sample_time)),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY file_path, direction ORDER BY n) AS run
         FROM carried WHERE direction IS NOT NULL)
SELECT file_path, min(previous) AS start_time, max(sample_time) AS end_time,
       direction::INT AS direction,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS total_seconds,
       make_timestamp((epoch_us(start_time) + epoch_us(end_time)) // 2) AS profile_time,
       count(*) + 1 AS n_samples
FROM runs GROUP BY file_path, direction, run HAVING total_seconds >= 300"""

# The result does not depend on how a file is split into ranges.
DBA_PARSE_RANGES = DBA_PARSE_LONG

SEGMENT_MERGE_RANGES = SEGMENT_CONVERT_MERGE
