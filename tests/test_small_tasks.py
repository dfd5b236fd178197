"""Steps over very many ids keep their tasks small, and settings return to what they were."""

import pytest
from filmlake.storage import scratch

PARTITIONS = "spark.sql.shuffle.partitions"


def _links(spark, node, via):
    return spark.createDataFrame([(f"a{i}", f"b{i // 2}") for i in range(400)], f"{node} STRING, {via} STRING")


def test_settings_return_after_a_failure(spark):
    before = spark.conf.get(PARTITIONS)
    with pytest.raises(ValueError), scratch.in_small_tasks(spark, 10**9):
        assert spark.conf.get(PARTITIONS) == "1000"
        raise ValueError
    assert spark.conf.get(PARTITIONS) == before
