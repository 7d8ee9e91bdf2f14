import pytest

from tallygrove.session import local_session
from tallygrove.settings import session_settings
from tests import awkward_tables
from tests.support import TINY_LIMITS


@pytest.fixture(scope="session")
def spark():
    # The tests plan many tiny queries, so the JVM's optimising JIT compiler would never pay off.
    session = local_session(
        4, "6g", **{"spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1"}
    )
    yield session
    session.stop()


@pytest.fixture
def tiny_limits(spark):
    """Force small inputs to use the execution plans intended for very large ones."""
    with session_settings(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["plans for small inputs", "plans for large inputs"])
def both_plans(request, spark):
    """Run a test with the default limits, and again with ``TINY_LIMITS``."""
    with session_settings(spark, TINY_LIMITS if "large" in request.param else {}):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return a data directory with the ``awkward_tables`` tables, each split into three files."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(data_dir)
    return str(data_dir)
