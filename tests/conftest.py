from __future__ import annotations

from contextlib import ExitStack
from functools import cache

import pytest

from shelfscope.session import run_concurrently, temporary_settings
from shelfscope.sources.scratch import scratch_scope
from tests.awkward import generate_edge_case_tables
from tests.support import create_local_session, sample_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(autouse=True)
def own_scratch_tables(spark):
    with scratch_scope(spark):
        yield


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """Return the input directories of the sample, edge-case and empty datasets."""
    return {
        "sample": sample_dir("sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request, folders):
    return folders[request.param]


@pytest.fixture(scope="module")
def run(spark, folders):
    """Return a function that gets a job's result for one input directory.

    To save time, each job runs on all directories concurrently and the results are cached.
    """

    @cache
    def run_on_all_dirs(job):
        return run_concurrently(
            spark, lambda data_dir: job(spark, data_dir).toArrow(), folders.values()
        )

    return lambda job, data_dir: spark.createDataFrame(run_on_all_dirs(job)[data_dir])


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))
