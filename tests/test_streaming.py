import pytest

from tests.compare import duck, rows_of_spark
from visitflow.plans import facts
from visitflow.schemas import SESSION_FIELDS


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_refresh_replaces_the_named_dimension(spark, sf0001):
    """A second build takes over the one table; a result read from the first keeps its rows."""
    from visitflow.plans import user_models as M

    first = M.build_users_dim(spark, sf0001)
    want = rows_of_spark(first)
    some = facts.empty_like(spark, SESSION_FIELDS)
    assert M.build_users_dim_from(spark, some).count() == 0 == spark.table("visitflow.users_dim").count()
    assert rows_of_spark(first) == want
