"""Exact de-duplication that survives a text making up a large share of the corpus.

Equal texts are combined in three steps, each keyed by digest *and* full
text, so a digest collision can never merge two different texts:

1. every task combines the copies it reads (the map side of the aggregate),
2. what is left of one digest is merged in ``salts`` separate groups,
3. the winners of the salted groups are combined into one row per text.

No step sends more than one row per task or salt for any text, however many
copies it has.  Decisions then travel back to the documents by digest alone,
as narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import ascii_lower, filled
from quarry.session import materialize

SALTS = 32


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     salts: int = SALTS, digest=_sha256) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  Of equal texts the largest id stays (``keep_id``); a null id
    stays only where no copy has an id.  Rows that repeat an id and text are
    one document delivered twice: both count in ``group_size`` and carry the
    same answer.  Other columns of ``docs`` are ignored.  ``digest`` maps the normalised
    text to a short key; any function of the text is safe.
    """
    text = ascii_lower(filled(F.col(text_col)))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("content")).withColumn("digest", digest(F.col("content")))
    salted = (keyed.groupBy("digest", F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt"), "content")
              .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("n")))
    texts = (salted.repartition("digest").groupBy("digest", "content")
             .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size")))
    # One digest with several texts is told apart by a plain number; normally every digest has one text.
    per_digest = materialize(texts.groupBy("digest").agg(
        F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")))
    if per_digest.where("texts > 1").isEmpty():
        answers = keyed.select("id", "digest", F.sha2("content", 256).alias("text_sha256")).join(
            per_digest.drop("texts"), "digest")
    else:
        answers = keyed.join(texts, ["digest", "content"]).withColumn("text_sha256", F.sha2("content", 256))
    return answers.select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          salts: int = SALTS) -> DataFrame:
    """The rows of ``docs`` that stay when of equal texts only the one with the largest id does, all columns kept.

    Rows that repeat both id and text, or share a text and have no id, are
    reduced to one.
    """
    decided = materialize(exact_duplicates(docs, id_col, text_col, salts).where("kept")
                          .groupBy(F.col(id_col).alias("__id"), F.col("text_sha256").alias("__sha"))
                          .agg(F.count(F.lit(1)).alias("__deliveries")))
    keyed = docs.withColumn("__own", F.sha2(ascii_lower(filled(F.col(text_col))), 256))
    kept = keyed.join(decided, F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__own") == F.col("__sha")))
    if decided.where("__deliveries > 1").isEmpty():
        return kept.select(docs.columns)
    once = kept.where("__deliveries = 1")
    return once.unionByName(kept.where("__deliveries > 1").dropDuplicates(["__id", "__sha"])).select(docs.columns)
