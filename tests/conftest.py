import pytest

from tests.awkward_data import write_edge_case_data
from tests.support import configured, local_session, sample_data_dir


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def data_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate joining two large tables."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_data(spark, output_dir)
    return output_dir
