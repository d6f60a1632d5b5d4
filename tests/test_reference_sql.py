"""Each query with reference SQL returns the same rows as that SQL over the same tables."""

import pytest

from eodlake.plans import jobs
from eodlake.plans.reference import reference_queries
from tests.compare import assert_same, duck
from tests.conftest import data_folder

QUERIES = reference_queries()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, name, scale):
    folder = data_folder(scale)
    result = getattr(jobs, name)(spark, folder)
    assert_same(result, duck(folder), QUERIES[name])
