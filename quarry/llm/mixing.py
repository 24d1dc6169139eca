"""Mix sources to target weights by repeating each document a Poisson number of times.

A source that should make up more of the training text than it does is
repeated, one that should make up less is thinned.  Each document draws its
number of copies on its own, from a Poisson distribution whose mean is the
source's repetition rate, so no task needs to know what another one drew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import filled
from quarry.session import materialize

# Share of the text a source gets: its size to this power, against the others'.
TEMPERATURE = 0.7


def source_rates(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                 weights: DataFrame | None = None, temperature: float = TEMPERATURE,
                 epochs: float = 1.0) -> DataFrame:
    """One row per source: ``source``, its ``share`` of the text now, its ``weight`` and its repetition ``rate``.

    ``weights (source, weight)`` gives the targets; a source it does not
    name gets none.  Without it a source's weight is its size to the power
    ``temperature``, which lifts small sources.  The mix as a whole has
    ``epochs`` times the size of the input.  Sizes are UTF-8 bytes plus one.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.octet_length(filled(F.col(text_col))) + F.lit(1)).cast("double").alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        named = weights.select(F.col("source").alias("__s"), F.col("weight").cast("double").alias("weight"))
        weighted = (sizes.join(named, F.col("source").eqNullSafe(F.col("__s")), "left").drop("__s")
                    .withColumn("weight", F.coalesce(F.greatest("weight", F.lit(0.0)), F.lit(0.0))))
    weighted = materialize(weighted)  # one row per source, read for the totals and for the rates
    total = weighted.agg(F.sum("size"), F.sum("weight")).first()
    all_size, all_weight = total[0] or 1.0, total[1] or 1.0
    return weighted.select(
        "source", (F.col("size") / all_size).alias("share"), (F.col("weight") / all_weight).alias("weight"),
        (F.col("weight") / all_weight * (epochs * all_size) / F.col("size")).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """P(count <= 0), P(count <= 1), ... for a Poisson variable of mean ``rate``, until nothing is left."""
    last = F.ceil(rate + F.lit(10.0) * F.sqrt(rate) + F.lit(20.0)).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))

    def add(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log_p.alias("log_p"),
                        F.concat(acc["steps"], F.array(F.element_at(acc["steps"], -1) + F.exp(log_p))).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["steps"])) \
        .otherwise(F.array(F.lit(1.0)))


def mix_sources(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", seed: int = 0) -> DataFrame:
    """Every document as often as it was drawn, in random order, with ``copy`` (from 1) and ``copies``.

    ``rates (source, rate)`` comes from ``source_rates``.  The draw is a
    function of seed, id and text: a second run makes the same mix, and rows
    that repeat both draw alike.  Null sources are a source of their own.
    Columns of ``docs`` named ``copy`` or ``copies`` are replaced.
    """
    docs = docs.drop("copy", "copies")
    steps = rates.select(F.col("source").alias("__source"), poisson_steps(F.col("rate")).alias("__steps"))
    ticket = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    # The upper 53 bits of the ticket as a number from 0 to 1.
    uniform = F.shiftrightunsigned(F.col("__ticket"), 11) / F.lit(float(1 << 53))
    drawn = (docs.withColumn("__ticket", ticket)
             .join(steps, docs[source_col].eqNullSafe(F.col("__source")))
             .withColumn("copies", F.size(F.filter("__steps", lambda p: p <= uniform)))
             .where("copies > 0")
             .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))
    order = F.xxhash64("__ticket", "copy")
    return (drawn.withColumn("__order", order).repartition("__order").sortWithinPartitions("__order")
            .select(*docs.columns, "copy", "copies"))
