"""Tests that every job with a SQL spec returns the same result as that spec."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests import awkward
from tests.builders import InputTables
from tests.comparison import assert_matches_spec
from tillwatch.jobs import JOBS
from tillwatch.operators.components import EDGES_PER_TASK_SETTING
from tillwatch.operators.skew import HOT_KEY_ROWS_SETTING
from tillwatch.sources.inputs import INPUT_SCHEMAS
from tillwatch.specs import list_spec_names

SPECIFIED_JOBS = [name for name in list_spec_names() if name in JOBS]

# These settings let a few hundred rows exercise the code paths intended for large clusters.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS_SETTING: "40",
    EDGES_PER_TASK_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Compare the selected jobs with their specs on one dataset, concurrently to save time."""
    session = spark.newSession()
    if request.param == "sample":
        data_dir = request.getfixturevalue("sample_dir")
    elif request.param == "awkward":
        data_dir = InputTables(tmp_path_factory.mktemp("awkward")).add(
            **awkward.generate_input_tables()
        )
        for key, value in LARGE_DATA_CONF.items():
            session.conf.set(key, value)
    else:
        tables = dict.fromkeys(INPUT_SCHEMAS, []) | awkward.generate_model_tables()
        data_dir = InputTables(tmp_path_factory.mktemp("empty")).add(**tables)

    def compare_with_spec(name: str) -> None:
        assert_matches_spec(JOBS[name](session, data_dir), name, data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    job_names = [case["name"] for case in cases if case["comparisons"] == request.param]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare_with_spec, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SPECIFIED_JOBS)
def test_job_matches_sql_spec(comparisons, name):
    comparisons[name].result()
