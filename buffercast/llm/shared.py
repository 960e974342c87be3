"""Helpers the training-data operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from buffercast.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared checkpoint folder.

    A lost executor then costs a read of the stored rows, not the steps before them.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links reduced to one edge per node: (node, smallest node it is joined to).

    Pairs within a large group are many, its nodes few, so this is what leaves a task.
    """
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[:len(left)], at[len(left):]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (root[a], root[b], a, b):
            np.minimum.at(new, end, least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]
