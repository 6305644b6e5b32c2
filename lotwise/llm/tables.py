"""How operators store tables that they read several times, and how they hand rows to Python."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from lotwise.session import checkpoint_dir

BATCH_ROWS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def map_batches(rows: DataFrame, run: Callable, schema: object) -> DataFrame:
    """``rows.mapInArrow(run, schema)`` with batches small enough for rows that hold whole documents.

    Spark's usual 10,000 documents a batch can take hundreds of megabytes in each task. The setting is the session's
    and stays lowered, because Spark reads it when the result is computed.
    """
    conf = rows.sparkSession.conf
    if not 0 < int(conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    return rows.mapInArrow(run, schema)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and return it as read back from there.

    Later stages then neither repeat the work nor depend on the executors that did it. Each call has a folder of its
    own; the folder stays, because the returned table is read lazily.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/lotwise-llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
