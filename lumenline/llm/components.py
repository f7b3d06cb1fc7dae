"""Connected components of links between ids: many by alternating star contractions, few within one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenline.session import checkpoint_dir


# Up to this many rows of ids stay in one task; shuffling so few costs more files and tasks than it spreads work.
ONE_TASK = 200_000


def gathered(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` in one partition if their ``count`` is small, so that grouping and joining them shuffles nothing."""
    return rows.coalesce(1) if count <= ONE_TASK else rows


def _smallest_reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each id of all links (columns u and v) with the smallest id that links lead to."""
    links = list(batches)
    ends = [b.column(side).to_numpy(zero_copy_only=False) for side in (0, 1) for b in links]
    if not ends:
        return
    ids, places = np.unique(np.concatenate(ends), return_inverse=True)
    u, v = places.reshape(2, -1)
    lowest = np.arange(len(ids))
    while (lowest[u] != lowest[v]).any():
        left, right = lowest[u], lowest[v]
        np.minimum.at(lowest, left, right)
        np.minimum.at(lowest, right, left)
        while (lowest[lowest] != lowest).any():
            lowest = lowest[lowest]
    kind = links[0].schema.types[0]
    yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(ids[lowest], kind)], names=["node", "component"])


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) for every id in ``links`` (columns a and b); the component is its smallest id.

    Each pass points every node's larger neighbours, then its smaller ones, at the node's smallest
    neighbour. Components shrink to stars in a number of passes that grows with the logarithm of
    their size; a pass is aggregates and joins, so a node with very many links is no single task's work.
    Up to ``ONE_TASK`` links are followed within one task instead: passes over so few would consist of
    shuffles and broadcasts that cost the driver more threads and memory than the links are worth.
    Links with a null end, and from an id to itself, connect nothing.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = edges.checkpoint()
    before = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        if state[0] <= ONE_TASK:
            kind = edges.schema["u"].dataType.simpleString()
            return edges.coalesce(1).mapInArrow(_smallest_reachable, f"node {kind}, component {kind}")
        before = state
        lowest = edges.union(edges.select("v", "u")).toDF("node", "other").groupBy("node").agg(
            F.least(F.min("other"), F.col("node")).alias("m"))
        upward = edges.join(lowest, edges.v == lowest.node).select(F.col("u"), F.col("m").alias("v"))
        nearest = upward.groupBy("u").agg(F.min("v").alias("m"))
        edges = upward.join(nearest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            nearest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
