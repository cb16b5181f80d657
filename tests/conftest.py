"""One Spark session for all tests, and one shared run of each job on a fleet with odd rows."""

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from driftwing import build_session
from driftwing.session import configure_session
from tests.odd_rows import write_edge_case_fleet
from tests.support import JobRun, physical_plan, recorded_plans, install_plan_recorder

JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xms3g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.log.level": "FATAL",
    }
    # Tasks get a second attempt, as they do on a cluster.
    return build_session("local[*, 2]", settings)


@pytest.fixture(scope="session", autouse=True)
def watched_actions() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        install_plan_recorder(patch)
        yield


@pytest.fixture
def strained(spark) -> SparkSession:
    """A session in which small inputs take the ways meant for huge ones.

    Blocks and groups are tiny, nothing is broadcast and no partitions are merged.
    """
    session = configure_session(spark.newSession())
    session.conf.set("spark.driftwing.blockSeconds", "10")
    session.conf.set("spark.driftwing.blockRows", "100")
    session.conf.set("spark.driftwing.broadcastRows", "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def fleet(tmp_path_factory) -> str:
    """The shared tables, with the odd rows of `odd_rows` added."""
    return write_edge_case_fleet(tmp_path_factory.mktemp("fleet"))


@pytest.fixture(scope="session")
def run(
    request, spark, fleet, tmp_path_factory
) -> Iterator[Callable[[Callable], JobRun]]:
    """Gives a job's one run on `fleet`. Jobs that selected tests name start ahead, side by side."""
    outputs: Path = tmp_path_factory.mktemp("outputs")
    started: dict[Callable, Future] = {}

    def execute(job: Callable) -> JobRun:
        folder = outputs / job.__name__
        writes = "out_dir" in inspect.signature(job).parameters
        with recorded_plans() as plans:
            result = (
                job(spark, fleet, out_dir=str(folder)) if writes else job(spark, fleet)
            )
            return JobRun(result.toArrow(), physical_plan(result), folder, plans)

    def start(job: Callable) -> Future:
        if job not in started:
            started[job] = pool.submit(execute, job)
        return started[job]

    pool = ThreadPoolExecutor(4)
    for item in request.session.items:
        if "job" in getattr(getattr(item, "callspec", None), "params", ()):
            start(item.callspec.params["job"])
    yield lambda job: start(job).result()
    pool.shutdown(cancel_futures=True)
