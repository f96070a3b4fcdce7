"""Every job with reference SQL returns the same rows as that SQL run by DuckDB.

Run over the ``odd`` tables, whose rows carry
NULLs, repeats and repeated keys.  Columns stamped at run time are not part
of the reference and are not compared.
"""

from __future__ import annotations

import pytest

from aislehouse import jobs
from aislehouse.plans import sql
from tests.oracle import differences, run_reference


@pytest.mark.parametrize("scale", ["odd"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, data_root, scale, name):
    tables = f"{data_root}/{scale}"
    got = getattr(jobs, name)(spark, tables)
    assert differences(got, run_reference(tables, name)) == []
