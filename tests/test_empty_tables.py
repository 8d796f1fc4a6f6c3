"""Test that every job accepts empty inputs and returns its usual schema with no rows (or zero counts)."""

import pytest

from spendcast.catalog import JOBS
from spendcast.plans.audits import stage_counts


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_empty_inputs_return_empty_result(spark, empty_dir, run_ahead, job):
    result = run_ahead(spark, empty_dir)
    assert all(str(field.type) != "null" for field in result.schema)
    if job is stage_counts:
        assert result["row_count"].to_pylist() == [0] * 10
    else:
        assert result.num_rows == 0
