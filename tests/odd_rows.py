"""Edge-case input rows for the jobs. All names, readings and corrupt records are synthetic."""

from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at, data_dir

# Valid deployment names that need special handling in paths, SQL and templates.
EDGE_CASE_DEPLOYMENTS = (
    "ñan dú/1-20221205",
    "q'uo%te{x}=$-20220101",
    "007-20000101",
    "..-20230731-x",
)
DEFAULT_DEPLOYMENT = "edge-20230110"


def staged(seconds: float | None, row_no: int = 1, **overrides) -> dict:
    """Build a `sensor_rows` row, defaulting to `DEFAULT_DEPLOYMENT` and next-day arrival."""
    return {
        "deployment": DEFAULT_DEPLOYMENT,
        "data_mode": "delayed",
        "source_file": "a.dat",
        "row_no": row_no,
        "arrived_at": at(86400),
        "sample_time": None if seconds is None else at(seconds),
        **overrides,
    }


def span(start: float, end: float, **overrides) -> dict:
    """Build a `profile_spans` row."""
    return {
        "deployment": DEFAULT_DEPLOYMENT,
        "data_mode": "delayed",
        "profile_time": at((start + end) / 2),
        "start_time": at(start),
        "end_time": at(end),
        "direction": 1,
        "total_seconds": end - start,
        **overrides,
    }


def sample(deployment: str, profile_id: int, seconds: float, **overrides) -> dict:
    """Build a `profile_samples` row."""
    key = {
        "deployment": deployment,
        "profile_id": profile_id,
        "sample_time": at(seconds),
    }
    return {**key, **overrides}


def sensor_file(name: str, text: str | None, hours: float = 0, **overrides) -> dict:
    """Build a `segment_files` or `dba_files` row that arrives `hours` into the test day."""
    return {
        "file_path": f"{DEFAULT_DEPLOYMENT}/{name}",
        "deployment": DEFAULT_DEPLOYMENT,
        "data_mode": "rt",
        "arrived_at": at(3600 * hours),
        "file_text": text,
        **overrides,
    }


def sensor_text(sensors: str, *lines: str, segment: str = "Edge-2023-010-0-1") -> str:
    """Return the text of a well-formed sensor file with the given sensors and data lines."""
    labels = [
        sensors,
        *(" ".join([label] * len(sensors.split())) for label in ("nodim", "8")),
    ]
    return "\n".join([f"full_filename: {segment}", *labels, *lines, ""])


def _deployments() -> list[dict]:
    malformed = ("", "c-２０２２１２０５", "d-20221205\n", "e-+2022120")
    names = (DEFAULT_DEPLOYMENT, *EDGE_CASE_DEPLOYMENTS, *malformed, "f-20991301")
    instruments = [
        None,
        {"nc_var_name": None},
        {"nc_var_name": "ctd", "attrs": {"calibration_date": "2021-02-29"}},
        {"nc_var_name": "ctd", "attrs": {"calibration_date": "2020-02-29\n"}},
        {
            "nc_var_name": "",
            "attrs": {"calibration_date": "2020-02-29", "make_model": None},
        },
    ]
    return [
        {
            "deployment": name,
            "project": "POLAR",
            "platform": {"instrument": " ctd ,,\toptode"},
            "global_attributes": {
                "title": "\t" if name else "  ",
                "geospatial_lat_min": "-1",
            },
            "instruments": instruments,
        }
        for name in names
    ]


def _sensor_defs() -> list[dict]:
    bounds = (
        ("1", "1"),
        (" 1", "2"),
        ("1", "1e999"),
        ("NaN", "2"),
        ("+.5", "-1."),
        ("1d", "2"),
    )
    return [
        {"sensor": f"x_bounds_{index}", "attrs": {"valid_min": low, "valid_max": high}}
        for index, (low, high) in enumerate(bounds)
    ] + [
        {
            "sensor": "X_Flag",
            "dtype": "i1",
            "nc_var_name": "flag.a`b",
            "attrs": {"units": None},
        },
        {"sensor": "x_flag", "dtype": "f4", "nc_var_name": "unused"},
        {"sensor": "x_overflow", "var_type": "i1", "nc_var_name": "temperature"},
        {"sensor": "X_ÄÖ", "dtype": "S1"},
    ]


def _store_objects() -> list[dict]:
    dock = f"dock/{DEFAULT_DEPLOYMENT}/"
    cache = "deployments/cache/"
    names = (
        *("", "/", "/a", "a//b", "dock/", "dock/x", "dock//y.sbd"),
        *(
            dock + name
            for name in (".sbd", "x.", "..a", "a.tar.gz", "b\n.sbd", "Q.CaC", "s/u.tbd")
        ),
        *(cache + name for name in ("Ä.cac", "ÄB.CAC", "Äb.CAC", "s/A.CAC", ".CAC")),
        "imagery-proc/shadowgraph/images/Dir1/output/output/a",
        "imagery-proc/shadowgraph/images/Dir1/output/a",
        "imagery-proc/shadowgraph/images/Dir1/a",
    )
    return [
        {"object_name": name, "size_bytes": len(name), "updated_at": at(0)}
        for name in names
    ]


def _segment_files() -> list[dict]:
    flight = sensor_text(
        "M_Depth m_present_time", "1 1673308900", "2 NaN", "3 1673308800", "x y"
    )
    science = sensor_text(
        "sci_m_present_time sci_water_temp", "1673308800 4", "1673308850 5"
    )
    return [
        sensor_file("a.sbd", flight),
        sensor_file("a.tbd", science, hours=6),
        sensor_file("b.SBD", flight.replace("-1", "-2"), hours=6 + 1e-6 / 3600),
        sensor_file("b.TBD", science, deployment="other-20230110"),
        sensor_file("b.tbd", science),
        sensor_file("c.Sbd", flight),
        sensor_file("d.mbd", "full_filename:\n" + flight),
        sensor_file("e.mbd", sensor_text("m_depth", "7", segment="../Up/One")),
        sensor_file("e.nbd", None),
        sensor_file("f.dbd", " \tsensor_list_crc:\tÄB x\r\nx_full_filename: no"),
        sensor_file("g.dbd", sensor_text("m_depth", segment="empty")),
    ]


def _dba_files() -> list[dict]:
    numbers = "+.5 1. -1E+2 1e-999 1e999 nan -NaN Infinity 0x1p3 1d .".split()
    ctd = "m_present_time m_gps_lat m_gps_lon sci_water_cond sci_water_temp sci_water_pressure"
    texts = (
        sensor_text(
            "m_present_time x",
            *(f"{1673308800 + i} {n}" for i, n in enumerate(numbers)),
        ),
        "\n \t\r\n a: b\n\nM_PRESENT_TIME\t Depth \r\ns m\n8 4\n\n 5\t 6 \r\n \n7 8 9\nk: 1\n3 4\r",
        sensor_text(
            "m_present_time", "0", "-1", "2147483647", "2147483647.5", "1e300", "NaN"
        ),
        sensor_text(
            ctd,
            "9 -6330 18000 4.2914 15 0",
            "10 NaN 1 0 5 1",
            "11 69696969 1 3 1e200 1",
        ),
        sensor_text(
            ctd, "2 100 100 NaN 1 1", "3 NaN NaN 3 1 1", "4 1 1 3 1 1", "4 200 0 9 1 1"
        ),
        sensor_text("a A", "1 2"),
        sensor_text("only_labels"),
        "a: b\nc: d",
        "x y\nm m\n",
        "x y\nm\n8 8\n1 2",
        " ",
    )
    return [sensor_file(f"{index}.dat", text) for index, text in enumerate(texts)]


def _sensor_rows() -> list[dict]:
    missing = {"x_nan": nan, "x_null": None}
    other_sensors = {
        "X_FLAG": 1,
        "x_flag": 0,
        "x_overflow": 300,
        "Depth": 9,
        "x_äö": 1,
        **missing,
    }
    rows = [
        staged(0, 1, depth=inf, m_depth=1, latitude=95, other_sensors=other_sensors),
        staged(10, 2, depth=1, m_depth=2, m_pitch=0.1),
        staged(10, 1, source_file="b.dat", arrived_at=at(10 + 72 * 3600 + 1)),
        staged(20, 3, depth=-inf, longitude=179),
        staged(1820, 4, depth=4, latitude=10),
        staged(3600, 5, m_depth=5),
        staged(5400.000001, 6, longitude=-179),
        staged(7200.000001, 7, m_depth=6),
        staged(400 * 86400, 8, depth=100, m_pitch=0.2),
        staged(0, 9, sample_time=datetime(1969, 12, 31, 23, 59, 59, 500000), depth=0),
        staged(0, 10, sample_time=datetime(2023, 3, 12, 2, 30)),
        staged(None, 1, deployment="undated-20230110"),
        staged(5, 1, data_mode="Delayed"),
        staged(5, 1, data_mode="rt", depth=2),
        staged(1820, 2, data_mode="rt", depth=3),
    ]
    for name in (*EDGE_CASE_DEPLOYMENTS, ""):
        rows += [
            staged(200 * i, i, deployment=name, depth=i if i % 2 else None)
            for i in range(5)
        ]
    return rows + 3 * rows[:1]


def _profile_spans() -> list[dict]:
    return [
        span(0, 3640),
        span(0, 3640, direction=None),
        span(0.2, 3640),
        span(1820, 1820),
        span(3600, 0, total_seconds=3600),
        span(10, 500 * 86400, total_seconds=inf),
        span(0, 20, start_time=datetime(1969, 1, 1), total_seconds=1e9),
        *(span(0, 400, deployment=name) for name in (*EDGE_CASE_DEPLOYMENTS, "")),
    ]


def _profile_samples() -> list[dict]:
    constant_readings = {
        "salinity": 34.1,
        "temperature": 2.3,
        "bb700_raw": 60,
        "flr_raw": 70,
        "par_raw": 0.5,
    }
    return [
        *(
            sample(
                "steady",
                p,
                4000 * p + 9 * i,
                idepth=i * i,
                pressure=i * i,
                **constant_readings,
            )
            for p in range(1, 5)
            for i in range(22)
        ),
        sample("single", 10, 0, idepth=350, salinity=30, bb700_raw=55, lat=-90, lon=0),
        sample("blank", 20, 0, lat=89.9, lon=180),
        sample("blank", 21, 0, lat=-89.9, lon=-180, idepth=nan, salinity=inf),
        sample("blank", 22, 86399, lat=nan, lon=0),
        sample(
            "wild",
            -2,
            0,
            idepth=0,
            salinity=-1,
            temperature=298.15,
            pressure=1,
            oxy4_oxygen=1,
        ),
        sample(
            "wild",
            -2,
            9,
            idepth=998,
            salinity=0,
            temperature=-300,
            pressure=-5,
            bb700_raw=1,
        ),
        sample("wild", -1, 9, idepth=-0.0, density=1020),
        sample(
            "wild",
            0,
            9,
            idepth=400,
            salinity=50,
            temperature=50,
            pressure=0,
            bb700_raw=4,
        ),
        sample(
            "wild", 0, 9e6, idepth=1e6, salinity=1e30, temperature=1e30, pressure=1e30
        ),
    ]


def _bottle_samples() -> list[dict]:
    times = (
        *(
            "10/01/2023 01:10",
            "  10/01/2023 02:15 ",
            "\t10/01/2023 01:10",
            "1/01/2023 01:10",
        ),
        *("29/02/2023 01:10", "10/01/2023 24:00", "10/01/2023 01:10:00", "", '"a",\nb'),
    )
    return [
        {
            "bottle_id": -1 - i,
            "deployment": "steady",
            "cast_time": time,
            "depth": 2.5,
            "sal": 34,
        }
        for i, time in enumerate(times)
    ] + [
        {
            "bottle_id": -20,
            "deployment": "wild",
            "cast_time": times[0],
            "depth": -9,
            "sal": 1,
        },
        {
            "bottle_id": -21,
            "deployment": "wild",
            "cast_time": times[0],
            "depth": inf,
            "sal": nan,
        },
        {
            "bottle_id": -22,
            "deployment": "blank",
            "cast_time": times[0],
            "depth": 1,
            "sal": 1,
        },
    ]


def _image_files() -> list[dict]:
    paths_by_deployment = {
        DEFAULT_DEPLOYMENT: (
            "é 20230110-000015-1.jpg",
            "x/é 20230110-000015-1.jpg",
            'x/ü,20230110-000009".jpg',
        ),
        "bad-20230110": (
            *(
                "a 20230230-000000.jpg",
                "a 20230110-000060.jpg",
                "a 20230110-240000.jpg",
            ),
            *("a 00000110-000000.jpg", "a 2023011-000000.jpg", "a 20230110-000000.JPG"),
        ),
        "spaceless-20230110": ("20230110-000000.jpg", ".jpg"),
        "nodash": (
            "GC01 a.png",
            "GC02 a.png",
            "GC03 b",
            "nodash b",
            "GC1 c",
            "GC04 d/e",
        ),
        **{
            name: (f"{i}/c 20230110-000500.jpg",)
            for i, name in enumerate((*EDGE_CASE_DEPLOYMENTS, ""))
        },
    }
    return [
        {
            "file_path": path,
            "deployment": deployment,
            "cam_type": "glidercam",
            "size_bytes": 1,
        }
        for deployment, paths in paths_by_deployment.items()
        for path in paths
    ]


def _camera_configs() -> list[dict]:
    solocam_config = '$,"a b",, \r\n $,no\n$,' + ",".join(f"\t{i}" for i in range(29))
    texts = {
        "20230110_solocam.cfg": solocam_config,
        "20230110T000000_solocam.cfg": solocam_config,
        "20230110T000015_solocam.cfg": solocam_config,
        "20229999T999999_solocam.cfg": solocam_config,
        "20230111_solocam.cfg": None,
        "latest_solocam.cfg": solocam_config,
        "_sample87.ma": " \tb_arg:\x0b x  1 # note\r\nb_arg#\n# b_arg",
        "x_proglets.dat": "proglet = a\r\nproglet = a\nproglet = a \nproglet # b\nproglet\r",
        "x_solocam.ini": "",
    }
    return [
        {"deployment": DEFAULT_DEPLOYMENT, "file_name": n, "file_text": text}
        for n, text in texts.items()
    ]


def config_files(
    deployment: str = DEFAULT_DEPLOYMENT, /, **changed: str | None
) -> list[dict]:
    """Build a deployment's four required `config_files` rows; `changed` overrides their text."""
    defaults = {
        "deployment": "platform: {id: edge, hull: 0055}\nglobal_attributes: {title: Own}",
        "global_attributes": "project: POLAR\ntitle: Shared\ntime_coverage_start: ' '",
        "instruments": "- {nc_var_name: ctd, attrs: {serial_number: 0733}}",
        "sensor_defs": "M_Depth: {dtype: f4, nc_var_name: z, attrs: {units: m}}\nodd: 1",
    }
    return [
        {
            "file_path": f"{deployment}/data/data-config/{config_name}.yml",
            "deployment": deployment,
            "file_text": text,
        }
        for config_name, text in (defaults | changed).items()
    ]


EDGE_CASE_BUILDERS = {
    "config_files": config_files,
    "deployments": _deployments,
    "sensor_defs": _sensor_defs,
    "store_objects": _store_objects,
    "segment_files": _segment_files,
    "dba_files": _dba_files,
    "sensor_rows": _sensor_rows,
    "profile_spans": _profile_spans,
    "profile_files": list,
    "profile_samples": _profile_samples,
    "bottle_samples": _bottle_samples,
    "image_files": _image_files,
    "camera_configs": _camera_configs,
}


def write_edge_case_fleet(folder: Path) -> str:
    """Write the shared test tables to `folder` with the edge-case rows appended."""
    for name, make_rows in EDGE_CASE_BUILDERS.items():
        shared = pq.read_table(f"{data_dir('sf0.01')}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(make_rows(), shared.schema)
        pq.write_table(
            pa.concat_tables([shared, edge_cases]), folder / f"{name}.parquet"
        )
    return str(folder)
