"""Check that every job expressible in SQL returns the same rows as its SQL definition."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql import DataFrameWriter

from tarnhouse.cli.jobs import JOBS
from tests.awkward_data import write_data_folder
from tests.comparison import (
    assert_same_rows,
    get_column_types,
    get_physical_plan,
    run_sql,
)


def get_sql_definition(job_name):
    package = JOBS[job_name].__module__.rpartition(".")[0]
    try:
        return getattr(import_module(f"{package}.definitions"), job_name.upper(), None)
    except ModuleNotFoundError:
        return None


JOBS_WITH_DEFINITION = [name for name in JOBS if get_sql_definition(name)]
JOBS_WITHOUT_DEFINITION = [name for name in JOBS if name not in JOBS_WITH_DEFINITION]

# Matches Cartesian and nested loop joins, and scalar or grouped-map Python UDFs.
UNSCALABLE_PLAN_PATTERN = re.compile(
    "Cartesian|NestedLoop|EvalPython|FlatMap(Co)?GroupsIn"
)


@pytest.fixture(scope="module")
def checked_writes():
    """Check the physical plan before each write, since downstream plans only show a file scan."""

    def with_plan_check(write):
        def check_and_write(writer, *args, **kwargs):
            assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(writer._df))
            write(writer, *args, **kwargs)

        return check_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "text", "save", "saveAsTable", "insertInto"):
            patch.setattr(
                DataFrameWriter, name, with_plan_check(getattr(DataFrameWriter, name))
            )
        yield


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    return {
        "usual": data_dir,
        "awkward": write_data_folder(tmp_path_factory.mktemp("awkward"), seed=1),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty"), seed=None),
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, folders, checked_writes):
    """Yield futures of (Arrow table, physical plan) for each selected job and data scenario.

    Jobs run concurrently because Spark overhead dominates on inputs this small.
    """

    def run_job(name, folder):
        result_df = JOBS[name](spark, folder)
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    yield {
        name: {
            scenario: pool.submit(run_job, name, folder)
            for scenario, folder in folders.items()
        }
        for name in (item.callspec.params["name"] for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITION)
def test_job_matches_sql_definition(folders, outcomes, name):
    for scenario, folder in folders.items():
        actual, plan = outcomes[name][scenario].result()
        assert_same_rows(actual, run_sql(folder, get_sql_definition(name)))
        assert not UNSCALABLE_PLAN_PATTERN.search(plan)


@pytest.mark.parametrize("name", JOBS_WITHOUT_DEFINITION)
def test_job_without_definition_preserves_schema_on_edge_case_and_empty_data(
    outcomes, name
):
    baseline, edge_case, empty = (
        future.result()[0] for future in outcomes[name].values()
    )
    assert (
        get_column_types(baseline)
        == get_column_types(edge_case)
        == get_column_types(empty)
    )
    assert edge_case.num_rows >= empty.num_rows
