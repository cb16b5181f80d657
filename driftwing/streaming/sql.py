"""DuckDB reference queries that give the expected final output of each streaming job in tests."""

from driftwing.operators.sql import interpolated
from driftwing.plans.ingest.sql import (
    PARSED_MERGED_FILES,
    PARSED_RAW_FILES,
    RAW_FILE_ROLES,
    clock_to_timestamp,
    sensor,
)
from driftwing.plans.products.sql import CLEAN_ROWS, DATED_ROWS, SERIES

REALTIME_REFRESH_RUN = f"""
WITH {PARSED_RAW_FILES},
clean AS (
    SELECT deployment, {clock_to_timestamp("clock_seconds")} AS sample_time, output_name,
           {sensor("sci_water_temp")} AS temperature, {sensor("m_depth")} AS m_depth,
           {sensor("m_pitch")} AS m_pitch, {sensor("m_roll")} AS m_roll
    FROM merged WHERE kept AND data_mode = 'rt' AND sample_time > TIMESTAMP '1970-01-01'
    QUALIFY row_number() OVER (PARTITION BY deployment, sample_time
                               ORDER BY output_name DESC, file_role DESC, row_no DESC) = 1)
SELECT deployment, sample_time, output_name, temperature,
       {interpolated("m_depth", "deployment")} AS imdepth,
       {interpolated("m_pitch", "deployment")} AS impitch,
       {interpolated("m_roll", "deployment")} AS imroll
FROM clean"""

STREAM_DBA_INGEST = f"""
WITH {PARSED_MERGED_FILES},
spans AS (SELECT file_path, min(sample_time) AS first_time, max(sample_time) AS last_time
          FROM timed GROUP BY ALL)
SELECT file_path, f.deployment, f.data_mode, r.names IS NOT NULL AS readable,
       count(*) FILTER (is_good) AS n_rows, count(*) FILTER (NOT is_good) AS n_bad,
       first_time, last_time
FROM dba_files f LEFT JOIN readable r USING (file_path) LEFT JOIN data USING (file_path)
LEFT JOIN spans USING (file_path) GROUP BY ALL"""

STREAM_SEGMENT_PAIRING = f"""
SELECT f.file_path, f.deployment, if(s.file_path IS NULL, 'flight_only', 'paired') AS state,
       s.file_path AS science_path, epoch(s.arrived_at - f.arrived_at) AS wait_seconds
FROM ({RAW_FILE_ROLES}) f LEFT JOIN segment_files s
     ON s.file_path = f.partner AND abs(epoch(s.arrived_at - f.arrived_at)) <= 6 * 3600
WHERE file_role = 'flight'"""

STREAM_DEDUPE_FIRST = f"""
SELECT {SERIES}, sample_time, arrived_at, source_file, row_no, m_depth, sci_water_temp
FROM ({DATED_ROWS})
QUALIFY row_number() OVER (PARTITION BY {SERIES}, sample_time
                           ORDER BY arrived_at, source_file, row_no) = 1"""

STREAM_CLEAN_UPSERT = f"""
SELECT {SERIES}, sample_time, source_file, row_no, depth, m_depth, m_pitch, m_roll
FROM ({CLEAN_ROWS})"""

STREAM_INTERPOLATION = f"""
SELECT {SERIES}, sample_time, {interpolated("m_depth", SERIES, max_gap_seconds=3600)} AS imdepth,
       {interpolated("m_pitch", SERIES, max_gap_seconds=3600)} AS impitch,
       {interpolated("m_roll", SERIES, max_gap_seconds=3600)} AS imroll
FROM ({CLEAN_ROWS})"""

STREAM_HOURLY_COVERAGE = f"""
SELECT {SERIES}, date_trunc('hour', sample_time) AS hour_start, count(*) AS n_rows,
       count(latitude + longitude) AS n_fixes, min(latitude) AS lat_min, max(latitude) AS lat_max,
       min(longitude) AS lon_min, max(longitude) AS lon_max,
       min(depth)::DOUBLE AS depth_min, max(depth)::DOUBLE AS depth_max
FROM ({DATED_ROWS}) GROUP BY ALL"""

STREAM_SURFACING_SESSIONS = f"""
WITH steps AS (
    SELECT *, sample_time - lag(sample_time) OVER w > INTERVAL 30 MINUTE AS paused
    FROM ({DATED_ROWS}) WINDOW w AS (PARTITION BY {SERIES} ORDER BY sample_time)),
numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY {SERIES} ORDER BY sample_time) AS n
    FROM steps)
SELECT {SERIES}, min(sample_time) AS session_start, max(sample_time) AS session_end,
       count(*) AS n_rows, max(m_depth)::DOUBLE AS max_depth
FROM numbered GROUP BY {SERIES}, n"""
