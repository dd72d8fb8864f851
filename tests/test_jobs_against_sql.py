"""Test that each job with a reference SQL statement returns the same result as that statement."""

from functools import partial
from importlib import resources

import pytest

from tests import odd_town
from tests.support import BATCH_JOBS, sample_data_dir
from zonescout.concurrency import run_concurrently
from zonescout.jobs import sql
from zonescout.sources.tables import SCHEMAS

JOBS_WITH_SQL = [
    name
    for name in BATCH_JOBS
    if resources.files(sql).joinpath(f"{name}.sql").is_file()
]


@pytest.fixture(scope="module")
def folders(odd_folder) -> dict[str, str]:
    return {"odd": odd_folder, "sample": sample_data_dir("sf0.01")}


def test_all_jobs_handle_empty_tables(spark, tmp_path):
    input_dir = odd_town.write(tmp_path, dict.fromkeys(SCHEMAS, []))

    def count_job_rows(name: str) -> tuple[str, int]:
        return name, len(BATCH_JOBS[name](spark, input_dir).collect())

    counts = run_concurrently(
        spark, *(partial(count_job_rows, name) for name in BATCH_JOBS)
    )
    fixed_row_counts = {"refresh_all_datasets": 8, "rent_null_profile": 10}
    fixed_row_counts |= {"fit_weights": 3, "train_scoring_model": 3}
    assert {name: count for name, count in counts if count} == fixed_row_counts
