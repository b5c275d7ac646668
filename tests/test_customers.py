"""Customer analytics against reference SQL."""

from __future__ import annotations

import pytest

from martgraph.plans import customers
from tests.conftest import assert_same_rows, duck

CASES = [
    ("customer_rfm", customers.customer_rfm_job, customers.CUSTOMER_RFM_SQL),
    ("customer_cohort_retention", customers.customer_cohort_retention_job,
     customers.CUSTOMER_COHORT_RETENTION_SQL),
    ("customer_region_mismatch", customers.customer_region_mismatch_job,
     customers.CUSTOMER_REGION_MISMATCH_SQL),
    ("customer_profile", customers.customer_profile_job, customers.CUSTOMER_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, odd, name, job, sql):
    for base in (sf01, odd):
        assert_same_rows(job(spark, base), duck(base, sql))
