import pytest

from forecourt.runtime.scratch import temporary_scratch
from forecourt.runtime.session import override_conf


@pytest.fixture(scope="module", autouse=True)
def small_shuffles(spark):
    with temporary_scratch(), override_conf(
        spark, {"spark.sql.shuffle.partitions": "3"}
    ):
        yield
