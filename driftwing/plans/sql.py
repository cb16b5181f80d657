"""DuckDB reference query that computes the expected summary of the main run for tests."""

from driftwing.plans.fleet.sql import DEPLOYMENT_VALIDATION
from driftwing.plans.imagery.sql import IMAGE_METADATA
from driftwing.plans.products.sql import (
    ACOUSTICS_DEPTH_FILE,
    CLEAN_ROWS,
    PROFILE_PRODUCT,
    SERIES,
)

_COUNTS = ", ".join(
    f"CASE WHEN status = 'done' THEN coalesce({name}, 0) END AS {name}"
    for name in (
        "trajectory_rows",
        "n_profiles",
        "profile_rows",
        "depth_lines",
        "image_rows",
    )
)

DEPLOYMENT_PRODUCTS_RUN = f"""
WITH verdicts AS (
    SELECT {SERIES}, folder,
           CASE WHEN data_mode NOT IN ('delayed', 'rt') THEN 'bad_mode'
                WHEN valid IS NULL THEN 'no_config'
                WHEN valid THEN 'done' ELSE 'invalid' END AS status
    FROM (SELECT DISTINCT {SERIES} FROM sensor_rows)
    LEFT JOIN ({DEPLOYMENT_VALIDATION}) USING (deployment)),
trajectories AS (SELECT {SERIES}, count(*) AS trajectory_rows FROM ({CLEAN_ROWS}) GROUP BY ALL),
profiles AS (SELECT {SERIES}, count(DISTINCT profile_name) AS n_profiles, count(*) AS profile_rows
             FROM ({PROFILE_PRODUCT}) GROUP BY ALL),
depths AS (SELECT {SERIES}, count(*) AS depth_lines FROM ({ACOUSTICS_DEPTH_FILE}) GROUP BY ALL),
pictures AS (SELECT deployment, 'delayed' AS data_mode, count(*) AS image_rows
             FROM ({IMAGE_METADATA}) GROUP BY ALL)
SELECT {SERIES}, status, CASE WHEN status = 'done' THEN folder END AS folder, {_COUNTS}
FROM verdicts LEFT JOIN trajectories USING ({SERIES}) LEFT JOIN profiles USING ({SERIES})
LEFT JOIN depths USING ({SERIES}) LEFT JOIN pictures USING ({SERIES})"""
