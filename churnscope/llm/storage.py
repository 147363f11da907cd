"""Reading input tables and cutting lineage through the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from churnscope.session import checkpoint_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path of its own for this run, in the folder that all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later steps read the files instead of recomputing, also after executors
    are lost.  Parquet takes a fraction of the space of a checkpointed RDD.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of each key in turn, from batches in which equal keys are adjacent."""
    pending: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        values = batch[key].to_numpy()
        cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(values)]
        if pending and pending[-1][key].iloc[-1] != values[0]:
            yield pd.concat(pending) if len(pending) > 1 else pending[0]
            pending = []
        for start, end in zip(bounds[:-2], bounds[1:-1]):
            pending.append(batch.iloc[start:end])
            yield pd.concat(pending) if len(pending) > 1 else pending[0]
            pending = []
        pending.append(batch.iloc[bounds[-2]:])
    if pending:
        yield pd.concat(pending) if len(pending) > 1 else pending[0]
