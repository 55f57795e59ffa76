import pytest

from adlens.plans import billing
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job", ["campaign_budget_pacing", "campaign_invoices"])
def test_billing_jobs_match_their_sql(spark, request, which, job):
    base = request.getfixturevalue(which)
    assert_same_rows(getattr(billing, job)(spark, base), duck(base), getattr(billing, f"{job.upper()}_SQL"))
