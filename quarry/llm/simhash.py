"""Near-duplicate documents by SimHash, linked through BK-trees.

A document's fingerprint is the bitwise majority of the hashes of its
three-word shingles; documents whose fingerprints differ in few bits are
near copies.  To find all such pairs, the distinct fingerprints are cut into
shards in which near fingerprints must meet (two fingerprints at distance r
agree on at least two of r + 2 blocks of bits), each shard is arranged as a
BK-tree, and every fingerprint searches its shards' trees, following only
the branches that can hold one within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.text import filled
from quarry.session import materialize

SHINGLE = 3
RADIUS = 3
HASH_SEED = 42
# Shards with more fingerprints than this are cut further, by more bits.
SHARD_SIZE = 4096
# Bit masks get finer at most so many times; a shard that is still larger is searched as it is.
REFINEMENTS = 2


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """64-bit fingerprint of UTF-8 text, A-Z lower-cased, words separated by ASCII white space.

    A bit is set when it is set in more than half of the shingles' XXH64
    values, repeats counted.  Text shorter than a shingle is one shingle;
    text without words has fingerprint 0.
    """
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else iter([words])
    count, ones = max(1, len(words) - shingle + 1), np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):  # bounded memory for very long texts
        part = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run, _ in zip(runs, range(1 << 16))),
                           np.uint64, min(1 << 16, count - start))
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """``simhash`` of a text column as a signed 64-bit number; null counts as empty."""
    @F.pandas_udf("bigint")
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([simhash(t, shingle) for t in batch], np.uint64).view(np.int64))

    return hashed(filled(text).cast("binary"))


class BkForest:
    """One BK-tree for each group of distinct fingerprints, all trees built and searched together.

    A node's children are keyed by their distance to it.  ``fingerprints``
    must be sorted by ``groups``.
    """

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray):
        self.items = fingerprints
        n = len(fingerprints)
        first = np.r_[True, groups[1:] != groups[:-1]] if n else np.zeros(0, bool)
        self.root = np.maximum.accumulate(np.where(first, np.arange(n), 0))
        keys, children = [], []
        waiting, at = np.flatnonzero(~first), self.root[~first]
        while len(waiting):
            # Items at the same node and distance share a branch; the first of them becomes its node.
            branch = at * 65 + self._distance(waiting, at)
            key, lead, own = np.unique(branch, return_index=True, return_inverse=True)
            keys.append(key)
            children.append(waiting[lead])
            rest = np.ones(len(waiting), bool)
            rest[lead] = False
            waiting, at = waiting[rest], waiting[lead][own][rest]
        self.keys = np.concatenate(keys) if keys else np.zeros(0, np.int64)
        self.children = np.concatenate(children) if children else np.zeros(0, np.int64)
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.children = self.keys[order], self.children[order]

    def _distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.items[a] ^ self.items[b]).astype(np.int64)

    def links(self, radius: int, block: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs within ``radius`` inside each group, in blocks of bounded size."""
        everyone = np.arange(len(self.items))
        stack = [(everyone[i:i + block], self.root[i:i + block]) for i in range(0, len(everyone), block)]
        while stack:
            item, node = stack.pop()
            apart = self._distance(item, node)
            near = (apart <= radius) & (item < node)
            if near.any():
                yield item[near], node[near]
            low = np.searchsorted(self.keys, node * 65 + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.keys, node * 65 + np.minimum(apart + radius, 64), side="right")
            fan = high - low
            # Cut before following the branches, so that no block grows beyond its bound.
            for part in np.split(np.arange(len(item)), np.flatnonzero(np.diff(np.cumsum(fan) // block)) + 1):
                n = fan[part]
                if n.sum():
                    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    stack.append((np.repeat(item[part], n), self.children[np.repeat(low[part], n) + step]))


def _spanning_links(forest: BkForest, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For each item that has near ones, a link to the first item it is connected to: one link instead of all pairs."""
    label = np.arange(len(forest.items))
    for a, b in forest.links(radius):
        while True:
            a, b = label[a], label[b]
            apart = a != b
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label[label] != label).any():
                label = label[label]
    linked = np.flatnonzero(label != np.arange(len(label)))
    return linked, label[linked]


def _search_shards(radius: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def linked(rows: pd.DataFrame) -> pd.DataFrame:
            shard = (rows["mask"].to_numpy()[1:] != rows["mask"].to_numpy()[:-1]) | (
                rows["bits"].to_numpy()[1:] != rows["bits"].to_numpy()[:-1])
            values = rows["fingerprint"].to_numpy()
            a, b = _spanning_links(BkForest(values.view(np.uint64), np.r_[0, np.cumsum(shard)]), radius)
            return pd.DataFrame({"a": values[a], "b": values[b]})

        for batch in batches:  # sorted by shard; the last one of a batch may go on in the next
            if not len(batch):
                continue
            last = (batch["mask"] == batch["mask"].iloc[-1]) & (batch["bits"] == batch["bits"].iloc[-1])
            if last.all() and held and (held[-1][["mask", "bits"]].iloc[-1] == batch[["mask", "bits"]].iloc[-1]).all():
                held.append(batch)
                continue
            yield linked(pd.concat([*held, batch[~last]]))
            held = [batch[last]]
        if held:
            yield linked(pd.concat(held))

    return search


def _split(bits: list[int], parts: int) -> list[int]:
    """Masks of ``parts`` nearly equal runs of the given bit places."""
    size, extra = divmod(len(bits), parts)
    masks, at = [], 0
    for p in range(parts):
        n = size + (p < extra)
        masks.append(sum(1 << b for b in bits[at:at + n]))
        at += n
    return masks


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _in_shards(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """(mask, bits, fingerprint): every shard a fingerprint belongs to.

    A shard is the fingerprints that agree on the bits of a mask.  Any two
    within ``radius`` share one: with r + 2 blocks, r differing bits leave
    two blocks equal.  Within a large shard the remaining bits are cut into
    r + 1 blocks, of which one is equal again.
    """
    blocks = _split(list(range(64)), radius + 2)
    masks = [a | b for a, b in combinations(blocks, 2)]

    def shards(of: Column) -> Column:
        return F.inline(F.transform(of, lambda m: F.struct(m.alias("mask"), F.col("fingerprint").bitwiseAND(m).alias("bits"))))

    placed = fingerprints.select("fingerprint", shards(F.array(*[F.lit(_signed(m)) for m in masks])))
    done = None
    for _ in range(REFINEMENTS):
        large = materialize(placed.groupBy("mask", "bits").count().where(F.col("count") > shard_size).select("mask", "bits"))
        if large.isEmpty():
            break
        small = placed.join(large, ["mask", "bits"], "left_anti")
        done = small if done is None else done.unionByName(small)
        finer = {m: [m | part for part in _split([b for b in range(64) if not m >> b & 1], radius + 1)] for m in masks}
        table = F.create_map(*[x for m, fine in finer.items() for x in
                               (F.lit(_signed(m)), F.array(*[F.lit(_signed(f)) for f in fine]))])
        placed = placed.join(large, ["mask", "bits"], "left_semi").select("fingerprint", shards(table[F.col("mask")]))
        masks = sorted({f for fine in finer.values() for f in fine})
    return placed if done is None else done.unionByName(placed)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    radius: int = RADIUS, shard_size: int = SHARD_SIZE) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``radius`` bits; ``component_id`` is the smallest id that can be reached
    over links, the document's own included (null only if no document there
    has an id).  Texts without words have fingerprint 0 and are linked like
    any other.  Equal fingerprints are searched once, however many documents have them.
    """
    hashed = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")))
    distinct = materialize(hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    shards = _in_shards(distinct.select("fingerprint"), radius, shard_size)
    links = (shards.repartition("mask", "bits").sortWithinPartitions("mask", "bits", "fingerprint")
             .mapInPandas(_search_shards(radius), "a bigint, b bigint"))
    member = connected_components(links)
    joined = member.join(distinct, member["node"] == distinct["fingerprint"]).select("fingerprint", "component", "first_id")
    named = joined.join(joined.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    component = (distinct.join(named.select("fingerprint", "component_id"), "fingerprint", "left")
                 .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    return hashed.join(component, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                         radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    Of documents without an id only those stay whose whole group has none.
    Rows that share an id stay or go together, so remove exact copies first.
    """
    stay = near_duplicates(docs, id_col, text_col, shingle, radius).where(F.col(id_col).eqNullSafe(F.col("component_id")))
    stay = stay.select(F.col(id_col).alias("__id")).distinct()
    return docs.join(stay, docs[id_col].eqNullSafe(stay["__id"]), "left_semi")
