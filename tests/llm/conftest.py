import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import settings


@pytest.fixture
def spark(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the shared session with small Arrow batches so that groups span batch boundaries."""
    overrides = {
        "spark.sql.shuffle.partitions": 2,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
    }
    with settings(spark, overrides):
        yield spark


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])
