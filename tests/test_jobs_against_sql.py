"""Each job with a DuckDB statement of its result returns exactly those rows."""

import os

import pytest

from attritionlab.plans import jobs
from attritionlab.plans.sql import statements
from compare import assert_same_rows, duckdb_rows

SQL = statements()


def folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    for candidate in (os.path.join(root, "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, name, folder):
    actual = getattr(jobs, name)(spark, folder).toPandas()
    expected = duckdb_rows(folder, SQL[name])
    assert_same_rows(actual, expected)
