"""Uniform shuffle of a table into shards of exactly planned sizes.

A plain random partition gives shards of random sizes.  Here the sizes come
first.  Blocks of input rows are counted, and a communication matrix says
how many rows each block sends to each shard.  Its rows are drawn from the
multivariate hypergeometric distribution, which is the distribution those
counts have under a uniformly random permutation of all rows.  Each block is
then permuted and cut by its row of the matrix, the pieces are exchanged,
and each shard is permuted again.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

# Rows of one input partition that are permuted together: 2 ** BLOCK_BITS at most.
BLOCK_BITS = 20
# Rows of one shard that are ranked by one task, on average.
CELL_ROWS = 500_000


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` balls taken without replacement are good ones.

    Inverts the distribution outwards from its mode, in a number of steps
    that follows its standard deviation, for populations of any size.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    p_mode = math.exp(log_choose(good, mode) + log_choose(bad, draws - mode) - log_choose(good + bad, draws))
    u = rng.random() - p_mode
    left, right, p_left, p_right = mode, mode, p_mode, p_mode
    while u > 0 and (left > low or right < high):
        if right < high:
            p_right *= (good - right) * (draws - right) / ((right + 1) * (bad - draws + right + 1))
            right += 1
            u -= p_right
            if u <= 0:
                return right
        if left > low:
            p_left *= left * (bad - draws + left) / ((good - left + 1) * (draws - left + 1))
            left -= 1
            u -= p_left
            if u <= 0:
                return left
        if p_left < 1e-300 and p_right < 1e-300:
            break
    return mode


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows sent from each block to each shard; column sums differ by at most one."""
    rng = random.Random(seed)
    total = sum(block_rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in block_rows:
        left, elsewhere, sent = rows, sum(room), []
        for s in range(shards):
            elsewhere -= room[s]
            n = hypergeometric(rng, room[s], elsewhere, left)
            sent.append(n)
            left -= n
        room = [r - n for r, n in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (place in the shard, gapless from 0).

    Every arrangement of the rows is equally likely, and shard sizes differ by at most one row.
    Null, repeated and equal rows are rows like any other; an empty table
    stays empty.  Columns of ``df`` named ``shard`` or ``slot`` are replaced.
    The rows are stored once with a number of their own, so that a task that
    is run again deals them the same way.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    rows = materialize(df.withColumn("__row", F.monotonically_increasing_id()))
    block = F.shiftright("__row", BLOCK_BITS)
    counts = sorted(rows.groupBy(block.alias("block")).count().collect())
    matrix = communication_matrix([r["count"] for r in counts], shards, seed)
    # The first rank that goes to each next shard, as small literal rows.
    cuts = json.dumps([{"block": r["block"], "cuts": [sum(m[:s + 1]) for s in range(shards)]}
                       for r, m in zip(counts, matrix)])
    plan = spark.range(1).select(F.inline(F.from_json(F.lit(cuts), "array<struct<block:long,cuts:array<long>>>")))

    local = Window.partitionBy("block").orderBy(F.xxhash64("__row", F.lit(seed)), "__row")
    sent = (rows.withColumn("block", block).withColumn("__rank", F.row_number().over(local)).join(plan, "block")
            .withColumn("shard", F.size(F.filter("cuts", lambda c: c < F.col("__rank"))).cast("int"))
            .drop("block", "cuts", "__rank"))

    # A shard is permuted in cells: a row's cell is drawn at random, and the cells lie one after the other.
    total = sum(r["count"] for r in counts)
    cells = max(1, math.ceil(total / shards / cell_rows))
    dealt = F.xxhash64("__row", F.lit(seed + 1))
    sent = sent.withColumn("__cell", F.pmod(dealt, F.lit(cells)).cast("int"))
    within = Window.partitionBy("shard", "__cell").orderBy(F.xxhash64("__row", F.lit(seed + 2)), "__row")
    ranked = sent.withColumn("slot", F.row_number().over(within).cast("long") - 1)
    if cells > 1:
        sizes = sent.groupBy("shard", "__cell").count()
        before = Window.partitionBy("shard").orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
        starts = sizes.select("shard", "__cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
        ranked = ranked.join(starts, ["shard", "__cell"]).withColumn("slot", F.col("slot") + F.col("__start"))
    return ranked.select(*df.columns, "shard", "slot")
