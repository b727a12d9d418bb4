"""Compare each job that has an exact result with its DuckDB query on typical, edge-case and nearly empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from samefolk.cli import JOBS
from tests.odd_tables import HEADER, generate_edge_case_tables
from tests.support import TABLES, assert_same_rows, run_sql, write_tables


def get_job_sql(job_name: str) -> str | None:
    """Return the SQL constant named after the job from its sibling `_sql` module, or None if there is none."""
    sql_module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(sql_module), job_name.upper(), None)
        if find_spec(sql_module)
        else None
    )


@pytest.fixture(scope="module")
def bare_data(tmp_path_factory) -> str:
    """Write a dataset containing only a model and one blank record per platform."""
    tables = {
        **dict.fromkeys(TABLES, ()),
        "shop_customers": [{"unique_id": "SHOP_0", "source_platform": "shop"}],
        "billing_customers": [{"unique_id": "BILL_0", "source_platform": "billing"}],
        "model_levels": generate_edge_case_tables(seed=1)["model_levels"],
        "export_lines": [
            {"file_name": name, "line_no": line_no, "line_text": line}
            for name in ("shop.csv", "billing.csv")
            for line_no, line in enumerate([HEADER, ",,,,,"])
        ],
    }
    return write_tables(tmp_path_factory.mktemp("bare"), **tables)


@pytest.fixture(scope="module")
def folders(small_data, odd_data, bare_data) -> dict[str, str]:
    return {"ordinary": small_data, "odd": odd_data, "bare": bare_data}


@pytest.fixture(scope="module", params=[name for name in JOBS if get_job_sql(name)])
def job(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def runs(spark, job, folders) -> dict[str, Future]:
    """Run the job on all datasets concurrently. On tables this small, that takes little longer than one run."""
    with ThreadPoolExecutor() as pool:
        return {
            kind: pool.submit(
                lambda path: JOBS[job](spark, path).toArrow(), folders[kind]
            )
            for kind in folders
        }


@pytest.mark.parametrize("kind", ["ordinary", "odd", "bare"])
def test_job_matches_reference_sql(job, folders, runs, kind):
    actual = runs[kind].result()
    expected = run_sql(folders[kind], get_job_sql(job))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert expected.num_rows > 0 or kind == "bare"
