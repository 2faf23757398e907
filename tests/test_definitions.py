"""Test each job against its reference SQL definition on sample, edge-case and empty inputs."""

import pytest

from crowdtone.catalog import JOBS
from crowdtone.definitions import find_definition_files
from crowdtone.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    assert_tables_equal,
    run_sql_definition,
    run_concurrently,
    write_inputs,
)

JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if name in find_definition_files()]
JOBS_WITHOUT_SQL_DEFINITION = [
    name for name in JOBS if name not in JOBS_WITH_SQL_DEFINITION
]


@pytest.fixture(scope="module")
def folders(sample_data, awkward_data, tmp_path_factory):
    empty_input_folder = write_inputs(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, [])
    )
    return {
        "sample": str(sample_data / "sf0.001"),
        "awkward": awkward_data,
        "empty": empty_input_folder,
    }


@pytest.fixture(scope="module")
def job_results(request, spark, folders):
    with run_concurrently(
        request, lambda job, corpus: JOBS[job](spark, folders[corpus]).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("corpus", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_definition(job_results, folders, job, corpus):
    expected = run_sql_definition(folders[corpus], job)
    assert_tables_equal(job_results[job, corpus].result(), expected)
    assert expected.num_rows or corpus != "awkward"


@pytest.mark.parametrize("corpus", ["awkward", "empty"])
@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL_DEFINITION)
def test_job_without_sql_definition_handles_edge_case_and_empty_inputs(
    job_results, job, corpus
):
    assert job_results[job, corpus].result().num_rows or corpus == "empty"
