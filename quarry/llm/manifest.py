"""A Merkle tree over a dataset: one root digest vouches for every row, and a short proof for a single one.

Each source has a tree of its own, whose leaves are the digests of its rows
in order of id; the sources' roots are the leaves of the tree above.  Three
consecutive nodes make a parent: the digest of their digests, written one
after another.

A level of the tree is kept as the string of all its digests.  Fixed-width
pieces of it are hashed into the level above, and what lies left and right of
a node in its piece are its siblings in the proof.  Sources can hold any share
of the rows, so levels are cut into aligned blocks: a block is climbed in one
row, and the nodes at the tops of the blocks are the leaves of the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.joins import broadcast_if_small
from quarry.functions.ordering import with_global_position
from quarry.session import materialize

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Nodes under one parent, and hexadecimal digits of a digest.
FAN = 3
DIGITS = 64
# Levels that are climbed inside one block of FAN ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 7

_PATH = "array<struct<before:string,after:string>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, so that no two rows are written alike."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _parents(level: Column) -> Column:
    width = FAN * DIGITS
    pieces = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(pieces, lambda i: F.sha2(level.substr(i * width + 1, F.lit(width)), 256)), "").cast("binary")


def _siblings(level: Column, node: Column) -> Column:
    """What lies before and after a node (counted from 0) in its piece of a level."""
    place = node % FAN
    first = (node - place) * DIGITS + 1
    return F.struct(level.substr(first, place * DIGITS).cast("string").alias("before"),
                    level.substr((node + 1) * DIGITS + 1, (FAN - 1 - place) * DIGITS).cast("string").alias("after"))


def tree_paths(nodes: DataFrame, block_levels: int = BLOCK_LEVELS) -> tuple[DataFrame, DataFrame]:
    """One tree for each group: its leaves (group, pos, carried, path, root) and its root (group, root).

    ``nodes`` has ``group`` (not null), ``pos`` (0 to size - 1), ``size``
    (leaves of the group), ``digest`` and ``carried``, which is handed on.
    """
    block = FAN ** block_levels
    # Levels up to a single node, as far as this round goes.
    climbs = sum(((F.col("size") > FAN ** level).cast("int") for level in range(block_levels)), F.lit(0))
    blocks = (nodes.groupBy("group", F.floor(F.col("pos") / block).alias("block"), "size")
              .agg(F.array_sort(F.collect_list(F.struct("pos", "digest", "carried"))).alias("held"))
              .withColumn("climbs", climbs)
              .withColumn("level0", F.array_join("held.digest", "").cast("binary")))
    for level in range(block_levels):
        below = F.col(f"level{level}")
        blocks = blocks.withColumn(f"level{level + 1}", F.when(F.col("climbs") > level, _parents(below)).otherwise(below))
    top = F.col(f"level{block_levels}").cast("string")
    blocks = materialize(blocks.withColumn("held", F.transform("held", lambda h: F.struct(h["pos"], h["carried"])))
                         .withColumn("root", top))
    if blocks.where(F.col("size") > block).isEmpty():
        roots = blocks.select("group", "root")
        blocks = blocks.withColumn("above", F.array().cast(_PATH))
    else:
        tops = blocks.select("group", F.col("block").alias("pos"), F.ceil(F.col("size") / block).alias("size"),
                             F.col("root").alias("digest"), F.lit(0).alias("carried"))
        above, roots = tree_paths(tops, block_levels)
        blocks = blocks.drop("root").join(
            above.select("group", F.col("pos").alias("block"), F.col("path").alias("above"), "root"), ["group", "block"])

    def placed(held: Column) -> Column:
        place = (held["pos"] % block).cast("int")
        path = F.array(*[_siblings(F.col(f"level{level}"), F.floor(place / FAN ** level).cast("int")) for level in range(block_levels)])
        return F.struct(held["pos"].alias("pos"), held["carried"].alias("carried"), F.slice(path, 1, F.col("climbs")).alias("path"))

    leaves = (blocks.select("group", "root", "above", F.explode(F.transform("held", placed)).alias("leaf"))
              .select("group", "leaf.pos", "leaf.carried", F.concat("leaf.path", "above").alias("path"), "root"))
    return leaves, roots


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``pos`` and ``size`` in their ``group``, by ``order``; a large group isn't gathered in one task."""
    placed = with_global_position(rows, ["group", *order], "at")
    groups = materialize(placed.groupBy("group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size")))
    return placed.join(broadcast_if_small(groups), "group").withColumn("pos", F.col("at") - F.col("first")).drop("at", "first")


def check_delivery(docs: DataFrame, delivered: dict[str, str] | None = None, columns: tuple[str, ...] = COLUMNS,
                   id_col: str = "doc_id", group_col: str = "source", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` and verify every row as it was delivered.

    ``delivered`` maps columns of the manifest to those that hold their
    values after delivery; the others are taken as unchanged.  Returns one row
    per row of ``docs``: id, ``leaf``, ``subroot`` (of its source),
    ``root``, ``proof_sha256`` (digest of its siblings), ``folded_root`` (what
    the delivered row leads to) and ``verified``.

    Nulls have a digest of their own; rows without a source form the first
    group, and rows without an id come first in theirs.  Rows that share an id are
    ordered by their digests.  An empty table gives no rows, and columns that
    aren't named are ignored.
    """
    after = delivered or {}
    leaves = materialize(docs.select(
        F.coalesce(F.concat(F.lit("+"), F.col(group_col).cast("string")), F.lit("")).alias("group"), F.col(id_col).alias("id"),
        row_digest([F.col(c) for c in columns]).alias("digest"), row_digest([F.col(after.get(c, c)) for c in columns]).alias("received")))
    carried = F.struct("id", "received", F.col("digest").alias("leaf")).alias("carried")
    rows, subroots = tree_paths(_numbered(leaves, ["id", "digest", "received"]).select("group", "pos", "size", "digest", carried),
                                block_levels)
    sources = _numbered(subroots.select(F.lit("").alias("group"), F.col("group").alias("carried"), F.col("root").alias("digest")),
                        ["carried"])
    above, _ = tree_paths(sources, block_levels)
    above = materialize(above.select(F.col("carried").alias("group"), F.col("path").alias("above"), F.col("root").alias("whole")))
    path = F.concat("path", "above")
    checked = (rows.join(broadcast_if_small(above), "group")
               .select("carried.*", "whole", F.col("root").alias("subroot"), proof_digest(path).alias("proof_sha256"),
                       folded(F.col("carried.received"), path).alias("folded_root")))
    return checked.select(F.col("id").alias(id_col), "leaf", "subroot", F.col("whole").alias("root"), "proof_sha256", "folded_root",
                          (F.col("folded_root") == F.col("whole")).alias("verified"))
