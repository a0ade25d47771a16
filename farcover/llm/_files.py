"""Files between the steps of a job, and model files that every worker needs."""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from farcover import config


def shared_file(spark: SparkSession, path: str | None, default: str) -> Broadcast:
    """Broadcasts the bytes of a vocabulary file of a few MB; without a path, ``default`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], default), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def stored(table: DataFrame, name: str) -> DataFrame:
    """Writes a table to a new shared folder and reads it back: it cuts lineage as a checkpoint does, and packs columns of numbers."""
    path = config.new_output_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
