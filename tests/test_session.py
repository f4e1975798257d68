"""Tasks of bounded size, whatever the input."""

from __future__ import annotations

from tidecast.session import ROWS_PER_TASK, bounded_tasks


def test_more_rows_get_more_tasks_and_settings_come_back(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    with bounded_tasks(spark, 500 * ROWS_PER_TASK):
        assert spark.conf.get(name) == "500"
        assert spark.range(10).repartition("id").rdd.getNumPartitions() <= 500
    assert spark.conf.get(name) == before
