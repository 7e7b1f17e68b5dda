"""Every job that has reference SQL returns the same rows as that SQL, on the regular
tables and on the small copy with nulls, repeated rows and repeated keys."""

import pytest

from ledgerlake.plans import sql as reference_sql
from tests.helpers import assert_same_rows
from tests.runners import RUNNERS


@pytest.mark.parametrize("name", reference_sql.names())
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    source_dir = request.getfixturevalue(which)
    df = RUNNERS[name](spark, source_dir)
    assert_same_rows(df, reference_sql.load(name), source_dir)
