"""DuckDB reference queries that the tests use to verify this package's jobs."""

from driftwing.operators.sql import finite, interpolated
from driftwing.plans.fleet.sql import CHOSEN_DEFINITIONS
from driftwing.plans.ingest.sql import (
    PARSED_MERGED_FILES,
    TRACK_OF_PARSED,
    WATER_OF_PARSED,
    sensor,
)
from driftwing.sensors import COMMON_VARIABLES, SENSOR_COLUMNS

SERIES = "deployment, data_mode"

DATED_ROWS = f"""
SELECT * REPLACE ({", ".join(f"{finite(name)} AS {name}" for name in SENSOR_COLUMNS)})
FROM sensor_rows WHERE sample_time != TIMESTAMP '1970-01-01'"""

_LAST = f"""QUALIFY row_number() OVER (PARTITION BY {SERIES}, sample_time
                                       ORDER BY source_file DESC, row_no DESC) = 1"""
CLEAN_ROWS = f"FROM ({DATED_ROWS}) {_LAST}"

CLEAN_SERIES = f"""
SELECT *, {interpolated("latitude", SERIES)} AS lat, {interpolated("longitude", SERIES)} AS lon,
       {interpolated("depth", SERIES)} AS idepth, {interpolated("m_depth", SERIES)} AS imdepth,
       {interpolated("m_pitch", SERIES)} AS impitch, {interpolated("m_roll", SERIES)} AS imroll
FROM ({CLEAN_ROWS})"""

COLUMN_READINGS = f"""
FROM (SELECT {SERIES}, sample_time, unnest({list(SENSOR_COLUMNS)}) AS sensor,
             unnest([{", ".join(f"{name}::DOUBLE" for name in SENSOR_COLUMNS)}]) AS reading
      FROM ({CLEAN_ROWS}))
WHERE reading IS NOT NULL"""

NAMED_SPANS = f"""
SELECT *, deployment || strftime(profile_time, '_%Y%m%dT%H%M%S_') || data_mode AS profile_name
FROM profile_spans
QUALIFY row_number() OVER (PARTITION BY {SERIES}, profile_name ORDER BY profile_time DESC,
                           start_time DESC, end_time DESC, direction DESC NULLS LAST) = 1"""

CLEAN_INTERPOLATE = f"""
SELECT {SERIES}, sample_time, source_file, row_no, idepth, imdepth, impitch, imroll
FROM ({CLEAN_SERIES})"""

CLEANING_AUDIT = f"""
WITH rows AS (
    SELECT *, nullif(sample_time, TIMESTAMP '1970-01-01') AS real_time,
           count(DISTINCT source_file) OVER (PARTITION BY {SERIES}, sample_time) AS n_files
    FROM sensor_rows)
SELECT {SERIES}, count(*) AS n_rows, count(*) - count(sample_time) AS n_null_time,
       count(sample_time) - count(real_time) AS n_epoch, count(DISTINCT real_time) AS n_clean,
       count(real_time) - n_clean AS n_repeats,
       count(DISTINCT real_time) FILTER (n_files > 1) AS n_cross_file
FROM rows GROUP BY 1, 2"""

_LAST_VALUES = ", ".join(
    f"last({name} ORDER BY source_file, row_no) FILTER ({name} IS NOT NULL) AS {name}"
    for name in SENSOR_COLUMNS
)
DEDUPE_COALESCE = f"""
SELECT {SERIES}, sample_time, count(DISTINCT (source_file, row_no)) AS n_sources, {_LAST_VALUES}
FROM ({DATED_ROWS}) GROUP BY ALL"""

LATE_FILE_MERGE = f"""
WITH timely AS (FROM ({DATED_ROWS}) WHERE arrived_at <= sample_time + INTERVAL 72 HOUR {_LAST}),
earlier AS (SELECT *, {interpolated("m_depth", SERIES)} AS imdepth FROM timely)
SELECT {SERIES}, sample_time,
       CASE WHEN b.row_no IS NULL THEN 'inserted'
            WHEN (a.source_file, a.row_no) != (b.source_file, b.row_no) THEN 'replaced'
            WHEN abs(a.imdepth - b.imdepth) > 1e-6 OR (a.imdepth IS NULL) != (b.imdepth IS NULL)
            THEN 'reinterpolated' END AS change_kind,
       a.source_file, a.row_no, a.imdepth
FROM ({CLEAN_SERIES}) a LEFT JOIN earlier b USING ({SERIES}, sample_time)
WHERE change_kind IS NOT NULL"""

TRAJECTORY_PRODUCT = f"""
SELECT {SERIES}, sample_time AS time, latitude, longitude, depth, m_depth, m_heading, m_pitch,
       m_roll, lat, lon, idepth, impitch, imroll, sci_water_cond AS conductivity, density,
       sci_water_pressure AS pressure, salinity, sci_water_temp AS temperature,
       sci_flbbcd_bb_units AS beta700, sci_flbbcd_chlor_units AS chlorophyll_a,
       sci_flbbcd_cdom_units AS cdom, sci_flbbcd_therm, sci_oxy4_oxygen AS oxy4_oxygen,
       sci_oxy4_saturation AS oxy4_saturation, sci_oxy4_temp AS oxy4_temp,
       m_final_water_vx, m_final_water_vy, c_wpt_lat, c_wpt_lon
FROM ({CLEAN_SERIES})"""

DBA_TO_TRAJECTORY = f"""
WITH {PARSED_MERGED_FILES},
kept AS (
    SELECT {SERIES}, sample_time, file_path AS source_file, row_no, ilatitude, ilongitude, depth,
           salinity, density, {sensor("sci_water_temp")} AS temperature,
           {sensor("m_pitch")} AS m_pitch, {sensor("m_roll")} AS m_roll
    FROM timed JOIN ({TRACK_OF_PARSED}) USING (file_path, sample_time)
    LEFT JOIN ({WATER_OF_PARSED}) USING (file_path, row_no) {_LAST})
SELECT {SERIES}, sample_time, ilatitude AS lat, ilongitude AS lon, depth, salinity, density,
       temperature, {interpolated("depth", SERIES)} AS idepth,
       {interpolated("m_pitch", SERIES)} AS impitch, {interpolated("m_roll", SERIES)} AS imroll
FROM kept"""

TRAJECTORY_DATE_SLICE = f"""
SELECT {SERIES}, sample_time, depth, idepth FROM ({CLEAN_SERIES})
WHERE sample_time::DATE BETWEEN '2023-01-10' AND '2023-01-13'"""

STORED_DATE_SLICE = f"""
SELECT {SERIES}, sample_time, lat AS ilatitude, lon AS ilongitude, idepth, imdepth, impitch, imroll
FROM ({CLEAN_SERIES}) WHERE sample_time::DATE BETWEEN '2023-01-10' AND '2023-01-13'"""


def wrap_longitude(longitude: str) -> str:
    """Build SQL that rounds a longitude to nine decimal places and wraps it to [-180, 180)."""
    return f"((floor(({longitude}) * 1e9 + 0.5) + 900e9) % 360e9 - 180e9) / 1e9"


def wrapped_track(clean_query: str) -> str:
    """Build a query for the interpolated positions and covering arcs of the rows in `clean_query`."""
    window_spec = f"PARTITION BY {SERIES} ORDER BY sample_time"
    return f"""
WITH marked AS (
    SELECT {SERIES}, sample_time, epoch_us(sample_time) AS t,
           CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180
                THEN {{t: t, y: latitude, x: {wrap_longitude("longitude")}}} END AS fix
    FROM ({clean_query})),
around AS (
    SELECT *, lag(fix IGNORE NULLS) OVER ({window_spec}) AS a, lead(fix IGNORE NULLS) OVER ({window_spec}) AS b
    FROM marked),
legs AS (SELECT *, (t - a.t) / (b.t - a.t) AS share, -{wrap_longitude("a.x - b.x")} AS east FROM around),
places AS (SELECT DISTINCT {SERIES}, fix.x AS x FROM marked WHERE fix IS NOT NULL),
arcs AS (
    SELECT {SERIES}, w.x AS lon_west, arg_max(e.x, (e.x - w.x + 360) % 360) AS lon_east,
           max(round((e.x - w.x + 360) % 360, 9)) AS lon_width
    FROM places w JOIN places e USING ({SERIES}) GROUP BY {SERIES}, w.x
    QUALIFY row_number() OVER (PARTITION BY {SERIES} ORDER BY lon_width, lon_west) = 1)
SELECT {SERIES}, sample_time, coalesce(fix.y, a.y + (b.y - a.y) * share) AS lat,
       coalesce(fix.x, {wrap_longitude("a.x + east * share")}) AS lon, lon_west, lon_east, lon_width
FROM legs LEFT JOIN arcs USING ({SERIES})"""


DATELINE_TRACK = wrapped_track(CLEAN_ROWS)

ALL_READINGS = f"""
FROM ({COLUMN_READINGS}
      UNION ALL
      SELECT {SERIES}, sample_time, lower(unnest(map_keys(other_sensors))),
             unnest(map_values(other_sensors))
      FROM ({CLEAN_ROWS}))
WHERE isfinite(reading)"""

TRAJECTORY_FULL_PRODUCT = f"""
WITH sensors AS (
    SELECT {SERIES}, sensor, coalesce(variable, sensor) AS variable, type_code, units,
           count(*) AS n_values, min(reading) AS min_value, max(reading) AS max_value
    FROM ({ALL_READINGS}) LEFT JOIN ({CHOSEN_DEFINITIONS}) USING (sensor) GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY {SERIES}, variable) > 1 AS name_clash FROM sensors"""

PROFILE_PRODUCT = f"""
SELECT {SERIES}, profile_name, sample_time, direction AS profile_direction, idepth, lat, lon,
       sci_water_temp AS temperature, salinity
FROM ({CLEAN_SERIES}) JOIN ({NAMED_SPANS}) USING ({SERIES})
WHERE sample_time BETWEEN start_time AND end_time"""

PROFILE_CENTERS = f"""
WITH clean AS ({CLEAN_ROWS}),
spans AS (SELECT DISTINCT {SERIES}, profile_time, start_time, end_time FROM profile_spans
          WHERE isfinite(total_seconds) AND total_seconds >= 300),
moments AS (FROM clean FULL JOIN (SELECT DISTINCT {SERIES}, profile_time AS sample_time FROM spans)
            USING ({SERIES}, sample_time)),
track AS (SELECT {SERIES}, sample_time AS profile_time,
                 {interpolated("latitude", SERIES)} AS profile_lat,
                 {interpolated("longitude", SERIES)} AS profile_lon FROM moments)
SELECT {SERIES}, profile_time, start_time, end_time, count(*) AS n_samples,
       avg(epoch_us(sample_time)) / 1e6 AS mean_seconds, profile_lat, profile_lon
FROM spans JOIN track USING ({SERIES}, profile_time) JOIN clean USING ({SERIES})
WHERE sample_time BETWEEN start_time AND end_time GROUP BY ALL"""

ACOUSTICS_SUPPORT_FILES = f"""
SELECT {SERIES}, sample_time, strftime(sample_time, '%m/%d/%Y') AS angle_date,
       strftime(sample_time, '%Y-%m-%d') AS gps_date,
       strftime(sample_time, '%H:%M:%S') AS time_text, degrees(impitch) AS pitch_angle,
       degrees(imroll) AS roll_angle, lat AS latitude, lon AS longitude
FROM ({CLEAN_SERIES})"""

ACOUSTICS_DEPTH_FILE = f"""
WITH series AS ({CLEAN_SERIES})
SELECT {SERIES}, unnest([1, 2]) AS line_no,
       unnest(['EVBD 3 8.0.73.30735', n::VARCHAR]) AS header_text
FROM (SELECT {SERIES}, count(*) AS n FROM series GROUP BY ALL)
UNION ALL BY NAME
SELECT {SERIES}, 2 + row_number() OVER (PARTITION BY {SERIES} ORDER BY sample_time) AS line_no,
       strftime(sample_time, '%Y%m%d') AS date_text,
       strftime(sample_time, '%H%M%S0000') AS time_text, idepth AS depth, 3 AS status_code
FROM series"""

COVERAGE_ATTRIBUTES = f"""
WITH steps AS (
    SELECT *, epoch_us(sample_time) - lag(epoch_us(sample_time))
                  OVER (PARTITION BY {SERIES} ORDER BY sample_time) AS gap
    FROM ({CLEAN_ROWS})),
titles AS (SELECT deployment, global_attributes['title'] AS title FROM deployments
           WHERE trim(title, ' ') != '')
SELECT {SERIES}, title, min(latitude) AS lat_min, max(latitude) AS lat_max,
       min(longitude) AS lon_min, max(longitude) AS lon_max,
       min(depth)::DOUBLE AS vertical_min, max(depth)::DOUBLE AS vertical_max,
       min(sample_time) AS coverage_start, max(sample_time) AS coverage_end,
       coalesce(sum(gap), 0) / 1e6 AS duration_seconds, median(gap) / 1e6 AS resolution_seconds
FROM steps LEFT JOIN titles USING (deployment) GROUP BY ALL"""

VALID_RANGE_FLAGS = f"""
SELECT {SERIES}, sample_time, sensor, reading, valid_low, valid_high
FROM ({COLUMN_READINGS}) JOIN ({CHOSEN_DEFINITIONS}) USING (sensor)
WHERE reading NOT BETWEEN valid_low AND valid_high"""

REALTIME_DELAYED_DRIFT = f"""
WITH readings AS (
    SELECT {SERIES}, sample_time, unnest(['depth', 'm_pitch', 'm_roll']) AS variable,
           unnest([depth, m_pitch, m_roll]) AS value
    FROM ({CLEAN_ROWS})),
paired AS (
    SELECT deployment, variable, sample_time, d.data_mode, d.value AS full_value, r.value AS sent
    FROM (FROM readings WHERE data_mode = 'delayed') d
    FULL JOIN (FROM readings WHERE data_mode = 'rt') r USING (deployment, variable, sample_time)),
errors AS (
    SELECT *, abs({interpolated("sent", "deployment, variable")}
                  - {interpolated("full_value", "deployment, variable")}) AS off
    FROM paired)
SELECT deployment, variable, count(*) AS n_compared, avg(off) AS mean_error, max(off) AS max_error
FROM errors WHERE data_mode = 'delayed' AND off IS NOT NULL GROUP BY ALL"""

_EXTENT = """count(*) AS n_rows, min(time) AS coverage_start, max(time) AS coverage_end,
    min(lat) AS lat_min, max(lat) AS lat_max, min(lon) AS lon_min, max(lon) AS lon_max,
    min(idepth) AS vertical_min, max(idepth) AS vertical_max"""
DESCRIBED_PRODUCTS = f"""
WITH rows AS MATERIALIZED ({TRAJECTORY_PRODUCT}),
spans AS ({NAMED_SPANS}),
moments AS (FROM (SELECT {SERIES}, time AS sample_time, latitude, longitude FROM rows)
            FULL JOIN (SELECT {SERIES}, profile_time AS sample_time FROM spans)
            USING ({SERIES}, sample_time)),
centres AS (SELECT {SERIES}, sample_time AS profile_time,
                   {interpolated("latitude", SERIES)} AS profile_lat,
                   {interpolated("longitude", SERIES)} AS profile_lon FROM moments),
products AS (
    SELECT {SERIES}, concat_ws('-', {SERIES}, 'trajectory') AS product_name,
           'trajectory' AS product_kind, {_EXTENT}, NULL AS profile_lat, NULL AS profile_lon
    FROM rows GROUP BY 1, 2
    UNION ALL
    SELECT {SERIES}, profile_name, 'profile', {_EXTENT}, max(profile_lat), max(profile_lon)
    FROM spans JOIN centres USING ({SERIES}, profile_time) JOIN rows USING ({SERIES})
    WHERE time BETWEEN start_time AND end_time GROUP BY 1, 2, 3),
held AS (
    SELECT {SERIES}, unnest(range({len(COMMON_VARIABLES)})) AS place,
           unnest({list(COMMON_VARIABLES)}) AS sensor,
           unnest({list(COMMON_VARIABLES.values())}) AS name,
           unnest([{", ".join(f"count({name})" for name in COMMON_VARIABLES.values())}]) AS n
    FROM rows GROUP BY 1, 2),
lists AS (
    SELECT {SERIES}, coalesce(string_agg(concat(name, '[', units, ']'), ',' ORDER BY place)
                              FILTER (n > 0), '') AS variables
    FROM held LEFT JOIN ({CHOSEN_DEFINITIONS}) USING (sensor) GROUP BY ALL),
given AS (
    SELECT deployment, global_attributes['title'] AS text,
           list_sort(list_distinct([item.nc_var_name FOR item IN instruments])) AS names
    FROM deployments)
SELECT products.* EXCLUDE (profile_lat, profile_lon), variables,
       coalesce(array_to_string(names, ','), '') AS instruments,
       CASE WHEN trim(text, ' ') != '' THEN text END AS title, profile_lat, profile_lon
FROM products JOIN lists USING ({SERIES}) LEFT JOIN given USING (deployment)"""
