"""Shards of even size that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenline.llm.placing import looked_up, running_totals
from lumenline.session import checkpoint_dir

# Passes in which linked documents move towards their neighbours' shard.
ROUNDS = 3
# Pieces above this part of a shard are placed one by one; there are at most shards / LARGE of them.
LARGE = 1 / 500


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with _size (UTF-8 bytes and 16), _text_crc32, _shard (from 0) and _slot (from 0, without gaps).

    Documents with equal texts are linked. Every document starts in the shard that its id's hash picks.
    In each pass, documents move to the shard that holds most of their neighbours; where more want to
    go than a shard has room for, a hash lets the fitting part of them move. Documents without a
    neighbour then fill the shards up to equal size. A group larger than a shard stays spread over several.
    A null text is an empty one.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.withColumns({
        "_size": F.octet_length(text).cast("long") + 16, "_text_crc32": F.crc32(text.cast("binary")), "_g": F.xxhash64(text),
        "_from": F.pmod(F.xxhash64(F.col(id_col)), F.lit(shards)).cast("int")})
    cells = rows.groupBy("_g", "_from").agg(F.sum("_size").alias("bytes"), F.count("*").alias("n")).withColumn(
        "shard", F.col("_from")).checkpoint()
    count, total, n_cells = cells.agg(F.sum("n"), F.sum("bytes"), F.count("*")).first()
    if not count:
        return rows.withColumns({"_shard": F.lit(0), "_slot": F.lit(0).cast("long")}).drop("_g", "_from")
    room = total / shards

    several = cells.groupBy("_g").agg(F.count("*").alias("parts")).where("parts > 1").select("_g")
    linked = cells.join(several, "_g", "left_semi").checkpoint()
    for turn in range(ROUNDS):
        linked = _moved(linked, room, turn).checkpoint()
    alone = cells.join(several, "_g", "left_anti").withColumn("shard", F.lit(None).cast("int"))
    placed = _evened(linked.unionByName(alone), shards, room, n_cells)

    found = rows.join(placed.select(F.col("_g").alias("_h"), F.col("_from").alias("_f"), F.col("shard").alias("_shard")),
                      (F.col("_g") == F.col("_h")) & (F.col("_from") == F.col("_f"))).drop("_h", "_f", "_from")
    return running_totals(found, ["_shard"], F.lit(1).cast("long"), F.struct(F.col(id_col), F.col("_g")),
                          [F.col(id_col), F.col("_g")], count).withColumnRenamed("_before", "_slot").drop("_g")


def _moved(linked: DataFrame, room: float, turn: int) -> DataFrame:
    """One pass: each part of a group asks for the shard with most of the group, and moves if the quota allows."""
    votes = linked.groupBy("_g", "shard").agg(F.sum("bytes").alias("held"))
    wanted = votes.groupBy("_g").agg(F.max_by("shard", F.struct("held", -F.col("shard"))).alias("to"))
    asked = linked.join(wanted, "_g")
    load = linked.groupBy(F.col("shard").alias("to")).agg(F.sum("bytes").alias("load"))
    demand = asked.where("shard <> to").groupBy("to").agg(F.sum("bytes").alias("demand"))
    quota = demand.join(load, "to", "left").select("to", F.expr(
        f"greatest(0D, ({room!r}D - coalesce(load, 0)) / demand)").alias("quota")).checkpoint()
    chance = F.pmod(F.xxhash64("_g", "_from", F.lit(turn)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return asked.join(looked_up(quota), "to", "left").withColumn(
        "shard", F.when((F.col("shard") != F.col("to")) & (chance < F.col("quota")), F.col("to")).otherwise(F.col("shard"))
    ).select("_g", "_from", "bytes", "n", "shard")


def _evened(cells: DataFrame, shards: int, room: float, n_cells: int) -> DataFrame:
    """Give every part a shard so that sizes come out even; parts with a shard keep it where they fit."""
    large = F.col("bytes") > room * LARGE
    load = [0.0] * shards
    chosen = []
    # At most shards / LARGE rows, as together they are no larger than all shards.
    rows = cells.where(large).select("_g", "_from", "bytes", "shard").collect()
    rest = []
    for r in sorted(rows, key=lambda r: (-r["bytes"], r["_g"], r["_from"])):
        if r["shard"] is not None and load[r["shard"]] + r["bytes"] <= room:
            load[r["shard"]] += r["bytes"]
            chosen.append((r["_g"], r["_from"], r["shard"]))
        else:
            rest.append(r)
    free = [(used, s) for s, used in enumerate(load)]
    heapq.heapify(free)
    for r in rest:
        used, s = free[0]
        heapq.heapreplace(free, (used + r["bytes"], s))
        chosen.append((r["_g"], r["_from"], s))
    load = [used for used, _ in sorted(free, key=lambda x: x[1])]

    small = cells.where(~large)
    held = dict(small.where("shard IS NOT NULL").groupBy("shard").agg(F.sum("bytes")).collect())
    stay = [min(1.0, max(0.0, room - load[s]) / held[s]) if held.get(s) else 1.0 for s in range(shards)]
    chance = F.pmod(F.xxhash64("_g", F.lit("stay")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    small = small.withColumn("shard", F.when(
        chance < F.element_at(F.array(*map(F.lit, stay)), F.col("shard") + 1), F.col("shard"))).checkpoint()
    for s, size in small.where("shard IS NOT NULL").groupBy("shard").agg(F.sum("bytes")).collect():
        load[s] += size
    left = small.where("shard IS NULL")
    amount = left.agg(F.sum("bytes")).first()[0] or 0
    gaps = _fill(load, amount)
    edges, at = [], 0.0
    for gap in gaps:
        at += gap
        edges.append(at)
    lined = running_totals(left, [], F.col("bytes"), F.col("_g"), [F.col("_g"), F.col("_from")], n_cells)
    middle = F.col("_before") + F.col("bytes") / 2
    last = max((s for s in range(shards) if gaps[s] > 0), default=0)
    shard = F.least(F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e <= middle)), F.lit(last))
    spark = cells.sparkSession
    fixed = spark.createDataFrame(chosen, "_g long, _from int, shard int")
    return fixed.unionByName(small.where("shard IS NOT NULL").select("_g", "_from", "shard")).unionByName(
        lined.select("_g", "_from", shard.alias("shard")))


def _fill(load: list[float], amount: float) -> list[float]:
    """How much of ``amount`` each shard takes so that the lowest rise to one level."""
    level, width = 0.0, 0
    order = sorted(load)
    total = 0.0
    for i, used in enumerate(order):
        if i and used * i - total >= amount:
            break
        total += used
        width = i + 1
    level = (amount + total) / width
    return [max(0.0, level - used) for used in load]
