"""Texts in blocks, and counts of 64-bit keys over all blocks.

A block is some megabytes of documents, picked by the hash of their ids. It sends each different key
once, with its count, to the key's bucket; the bucket adds the counts up and answers every block in the
order of its keys, so the answer needs no keys. However common a key is, a block sends it once.
The work of a block or bucket is numpy on arrays; Spark moves the rows between them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text bytes of a block. A task holds one block at a time, with arrays of about ten times this size.
BLOCK_TEXT = 5 << 20

SENT = "bucket int, kind int, block int, keys binary, counts binary"


def text_blocks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """(block, id, text) with each block's rows in one partition, and the number of blocks."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_TEXT))
    return texts.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).repartition(blocks, "block"), blocks


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts as one byte each; from 255 up, the byte is 255 and the count follows after all bytes."""
    large = counts >= 255
    return np.where(large, 255, counts).astype(np.uint8).tobytes() + counts[large].astype(np.int64).tobytes()


def unpack_counts(packed: bytes, n: int) -> np.ndarray:
    counts = np.frombuffer(packed, dtype=np.uint8, count=n).astype(np.int64)
    large = counts == 255
    counts[large] = np.frombuffer(packed, dtype=np.int64, count=int(large.sum()), offset=n) if large.any() else 0
    return counts


def bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's range of key values begins in sorted keys, with the end."""
    bounds = np.array([(b << 64) // buckets for b in range(1, buckets)], dtype=np.uint64)
    return np.concatenate(([0], np.searchsorted(keys, bounds), [len(keys)]))


def send_keys(block: int, kind: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> list[tuple]:
    """Rows of ``SENT`` for a block's sorted different keys."""
    edges = bucket_edges(keys, buckets).tolist()
    return [(b, kind, block, keys[s:e].tobytes(), pack_counts(counts[s:e]))
            for b, (s, e) in enumerate(zip(edges[:-1], edges[1:])) if e > s]


def answers_of(table: pa.Table, kind: int) -> np.ndarray:
    """A block's answers (rows of ``ANSWERED``) of one kind, in the order of the keys that it sent."""
    rows = sorted((b, n, c) for k, b, n, c in zip(*(table[x].to_pylist() for x in ("kind", "bucket", "asked", "counts")))
                  if k == kind)
    return np.concatenate([np.zeros(0, np.int64), *(unpack_counts(c, n) for _, n, c in rows)])


def to_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) if rows else [[]] * len(schema)
    return pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)


SENT_SCHEMA = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()),
                         ("counts", pa.binary())])
ANSWER_SCHEMA = pa.schema([("block", pa.int32()), ("kind", pa.int32()), ("bucket", pa.int32()), ("asked", pa.int32()),
                           ("counts", pa.binary()), ("total", pa.int64()), ("different", pa.int64())])
ANSWERED = "block int, kind int, bucket int, asked int, counts binary, total long, different long"


def add_up(table: pa.Table) -> pa.Table:
    """One bucket of one kind: the sum of every key's counts, for each block that sent the key."""
    blocks, keys, counts = (table[x].to_pylist() for x in ("block", "keys", "counts"))
    bucket, kind = table["bucket"][0].as_py(), table["kind"][0].as_py()
    keys = [np.frombuffer(k, dtype=np.uint64) for k in keys]
    values, places = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.zeros(len(values), dtype=np.int64)
    at = 0
    slices = []
    for k, c in zip(keys, counts):
        own = places[at:at + len(k)]
        sums[own] += unpack_counts(c, len(k))  # a block's keys differ, so no place comes twice
        slices.append(own)
        at += len(k)
    total, different = int(sums.sum()), int((sums > 0).sum())
    return to_table([(b, kind, bucket, len(own), pack_counts(sums[own]), total if not i else 0, different if not i else 0)
                     for i, (b, own) in enumerate(zip(blocks, slices))], ANSWER_SCHEMA)


def totals(sent: DataFrame) -> DataFrame:
    """Rows of ``ANSWERED`` for rows of ``SENT``; total and different add up to those of all keys of a kind."""
    return sent.groupBy("kind", "bucket").applyInArrow(add_up, ANSWERED)
