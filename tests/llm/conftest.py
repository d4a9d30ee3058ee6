import pytest

from bidtrail.llm.frames import BROADCAST_SETTING
from bidtrail.session import settings


@pytest.fixture(autouse=True)
def few_partitions(request):
    if "spark" not in request.fixturenames:
        yield
        return
    with settings(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": "3"}
    ):
        yield


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to exercise the plans used when both sides of a join are large."""
    with settings(
        spark, {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
