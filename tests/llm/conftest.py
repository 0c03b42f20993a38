import pytest

from rimeforge.settings import configured


@pytest.fixture(autouse=True)
def few_tasks(spark):
    """Lower parallelism to reduce per-task Python overhead while keeping multiple partitions."""
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.leafNodeDefaultParallelism",
    )
    with configured(spark, dict.fromkeys(config_keys, "3")):
        yield
