"""Document fingerprints from closed syncmers.

A text is a sequence of words.  Of every ``K`` consecutive words the run is
selected when the word with the smallest hash is the first or the last of
them (a closed syncmer).  Whether a run is selected depends on its own words
only, never on its neighbours, so a passage keeps its selected runs, its
anchors, wherever it is moved to and whatever surrounds it.

A fingerprint lists, in text order, each anchor together with the anchor after
it and the distance between them.  Two texts share such an entry where they
hold the same two anchors in the same places relative to each other, so the
share of common entries tells how much of two texts agrees in words and order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.text import filled

K = 4

# Documents that one task puts in order, and the fewest such ranges.
RANGE_ROWS = 10_000
FEWEST_RANGES = 200

# White space separates words; a CJK character is a word of its own.
_CJK = r"[\x{2E80}-\x{9FFF}]"
WORD_BREAK = rf"\s+|(?<={_CJK})|(?={_CJK})"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _selected(hashes: Column) -> Column:
    """Places (from 0) where a run of K words starts whose smallest word hash lies at an edge."""
    def at_edge(first: Column, i: Column) -> Column:
        last = F.get(hashes, i + (K - 1))
        inner = [F.get(hashes, i + j) for j in range(1, K - 1)]
        opens = first <= last
        closes = last <= first
        for h in inner:
            opens, closes = opens & (first <= h), closes & (last <= h)
        return F.when(opens | closes, i)

    return F.filter(F.transform(hashes, at_edge), lambda i: i.isNotNull())


def _word_hashes(text: Column) -> Column:
    lower = F.lower(filled(text))
    # Looking for CJK characters once is faster than at every place where a word may end.
    words = F.when(lower.rlike(_CJK), F.split(lower, WORD_BREAK)).otherwise(F.split(lower, r"\s+"))
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def anchors(text: Column) -> Column:
    """Selected runs of ``text`` as array<struct<position, hash>>, ``position`` being the first word's, from 0.

    Equal anchors of two texts line up the passages they share.  A text of
    fewer than ``K`` words has one anchor, all of it; an empty one has none.
    """
    def of(h: Column) -> Column:
        whole = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(h).alias("hash")))
        runs = F.transform(_selected(h), lambda i: F.struct(i.alias("position"), F.xxhash64(F.slice(h, i + 1, K)).alias("hash")))
        return F.when(F.size(h) >= K, runs).when(F.size(h) > 0, whole)

    return F.coalesce(_let(_word_hashes(text), of), F.array().cast("array<struct<position:int,hash:bigint>>"))


def fingerprint(text: Column) -> Column:
    """For each anchor of ``text``, in text order, a 32-bit hash of it, the next one and their distance; empty for empty text."""
    def linked(found: Column) -> Column:
        def entry(anchor: Column, i: Column) -> Column:
            following = F.get(found, i + 1)
            return F.hash(anchor["hash"], following["hash"], following["position"] - anchor["position"])

        return F.transform(found, entry)

    return _let(anchors(text), linked)


def as_string(hashes: Column) -> Column:
    """A fingerprint as text: 8 hexadecimal digits for each entry."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h.cast("long").bitwiseAND(F.lit((1 << 32) - 1)))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Of the distinct entries of two fingerprints, the share that is in both, 0 to 1; two empty texts are alike."""
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(
        F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)))


def order_key(id_value: Column, text: Column) -> Column:
    """A string that sorts like the id, and like a hash of the text where ids are equal; a null id comes first."""
    def digits(number: Column) -> Column:  # without the sign bit, hexadecimal digits sort like the numbers
        return F.lpad(F.hex(number.bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")

    return F.concat(F.coalesce(digits(id_value.cast("long")), F.lit("")), F.lit(" "), digits(F.xxhash64(text)))


def with_next_row(df: DataFrame, key: str, carried: list[str], ranges: int) -> DataFrame:
    """``df`` with ``next``, a struct of the columns ``carried`` of the row with the next smaller ``key`` (a string).

    The row with the smallest key is followed by the one with the largest; a
    lone row follows itself.  Keys are cut into about ``ranges`` ranges that
    each go to one task, and the first row of a range is also sent to the
    range before it, so that every row meets the next one without one
    global order.  The driver receives one key for each range.
    """
    tops = (df.select(key).repartitionByRange(ranges, key).groupBy(F.spark_partition_id()).agg(F.max(key).alias("top")).collect())
    starts = sorted((t["top"] for t in tops), reverse=True) or [""]
    listed = F.split(F.lit(",".join(starts)), ",")  # becomes a constant of the plan
    # Range r holds the keys from starts[r] down to above starts[r + 1], found by halving the distance at every step.
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(starts).bit_length()))])
    in_range = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(listed, at + step) >= F.col(key), at + step).otherwise(at))
    placed = df.withColumn("__range", in_range)
    here = F.struct(F.col("__range").alias("range"), F.lit(False).alias("guest"))
    before = F.struct(F.when(F.col("__range") == 0, F.lit(len(starts) - 1)).otherwise(F.col("__range") - 1).alias("range"),
                      F.lit(True).alias("guest"))
    places = F.when(F.get(listed, F.col("__range")) == F.col(key), F.array(here, before)).otherwise(F.array(here))
    order = Window.partitionBy("__range").orderBy("__guest", F.col(key).desc())
    return (placed.select(*df.columns, F.explode(places).alias("__at"))
            .select(*df.columns, F.col("__at.range").alias("__range"), F.col("__at.guest").alias("__guest"))
            .withColumn("next", F.lead(F.struct(*carried)).over(order))
            .where(~F.col("__guest")).drop("__range", "__guest"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, to measure how well fingerprints survive edits.

    The edited text has its last third (rounded down) replaced by as many
    leading characters of the next document, in descending order of id.
    Returns id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` and the likeness of the fingerprint to the edited
    text's (``near_edited``) and to the next document's (``near_next``).
    Null text is empty text, rows without an id come last, and rows that
    share an id are ordered by a hash of their text.  An empty table gives no rows.
    """
    own = docs.select(F.col(id_col).alias("id"), filled(F.col(text_col)).alias("text")).withColumn("key", order_key(F.col("id"), F.col("text")))
    ranges = max(FEWEST_RANGES, docs.count() // RANGE_ROWS)
    third = F.floor(F.length("text") / 3).cast("int")
    # Each text is fingerprinted once, and its fingerprint travels with it to the row before.
    edited = (with_next_row(own.withColumn("own", fingerprint(F.col("text"))), "key", ["text", "own"], ranges)
              .select("id", F.length("text").cast("long").alias("n_chars"), "own", F.col("next.own").alias("following"),
                      F.concat(F.substring("text", F.lit(1), F.length("text") - third),
                               F.substring("next.text", F.lit(1), third)).alias("edited"))
              .withColumn("changed", fingerprint(F.col("edited"))))
    return edited.select(F.col("id").alias(id_col), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                         as_string(F.col("own")).alias("fingerprint"),
                         as_string(F.col("changed")).alias("edited_fingerprint"),
                         likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                         likeness(F.col("own"), F.col("following")).alias("near_next"))
