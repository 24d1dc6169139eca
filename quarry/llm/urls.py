"""URL filter: explicit rules first, then a comparison of two character language models.

The rules decide the URLs they name.  The URLs that rules accept and reject
are also the examples from which two variable-order Markov models learn how
accepted and rejected addresses are spelled.  A URL without a rule is
accepted or blocked by the difference of its log-likelihoods under the two,
per character, against a threshold calibrated on examples the models have
not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.config import Limits
from quarry.functions.joins import broadcast_if_small
from quarry.llm.text import ascii_lower, filled
from quarry.session import materialize

# Longest context, in characters.
ORDER = 4
ALPHABET = 256
# Where the models are too large to broadcast, a run that makes up more than one in COMMON of those to look up goes to SALTS tasks.
COMMON = 1000
SALTS = 100
# Runs have up to ORDER + 1 characters; this many take some 50 MB on each executor.
BROADCAST = Limits(broadcast_rows=500_000)


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and where there is no ``://``."""
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = filled(url)
    return ascii_lower(F.regexp_extract(text, shape, 1)), F.regexp_extract(text, shape, 2)


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.name)):  # the longest is put in front of the others
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(df: DataFrame, *keep: str) -> DataFrame:
    """One row for each character of ``address`` and context length: ``gram`` is the context and the character."""
    place = F.explode(F.sequence(F.lit(1), F.length("address")))
    size = F.explode(F.sequence(F.lit(1), F.least(F.col("place"), F.lit(ORDER + 1))))
    return (df.where("address <> ''").select("*", place.alias("place")).select("*", size.alias("size"))
            .select(*keep, "size", F.substring("address", F.col("place") - F.col("size") + 1, F.col("size")).alias("gram")))


def fit_url_models(examples: DataFrame) -> DataFrame:
    """Weights of character runs, from ``examples (address, verdict, n)``: (gram, weight, leads), one row for each run.

    Each model estimates a character from its context by interpolating all
    context lengths from none to ``ORDER`` (Witten-Bell smoothing), so each
    context length adds its part to the log-likelihood difference between
    the accepting and the rejecting model.  After a known context, a
    character that never followed it there adds ``leads`` of the context; one
    that did adds the ``weight`` of the whole run on top.  The empty run is
    the context of length 0.
    """
    seen = _grams(examples, "verdict", "n").groupBy("size", "gram").agg(
        *[F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0)).alias(v) for v in ("allow", "block")])
    seen = materialize(seen.withColumn("context", F.expr("left(gram, size - 1)")))
    contexts = seen.groupBy("size", "context").agg(
        *[F.sum(v).alias(f"{v}_total") for v in ("allow", "block")],
        *[F.sum((F.col(v) > 0).cast("int")).alias(f"{v}_kinds") for v in ("allow", "block")])
    contexts = materialize(contexts)
    counted = seen.join(contexts, ["size", "context"])
    shorter, scored = None, []
    for size in range(1, ORDER + 2):
        level = counted.where(F.col("size") == size)
        if shorter is None:
            level = level.withColumns({f"{v}_below": F.lit(1.0 / ALPHABET) for v in ("allow", "block")})
        else:
            level = level.withColumn("suffix", F.expr("substring(gram, 2)")).join(
                shorter.select(F.col("gram").alias("suffix"), *[F.col(f"{v}_p").alias(f"{v}_below") for v in ("allow", "block")]),
                "suffix")
        for v in ("allow", "block"):
            known = F.col(f"{v}_total") + F.col(f"{v}_kinds")
            level = level.withColumn(f"{v}_p", F.when(known == 0, F.col(f"{v}_below")).otherwise(
                (F.col(v) + F.col(f"{v}_kinds") * F.col(f"{v}_below")) / known))
        # Stored, since the next level and the result both read it.
        shorter = materialize(level.select("gram", "allow_p", "block_p",
                                           (F.log(F.col("allow_p") / F.col("block_p"))
                                            - F.log(F.col("allow_below") / F.col("block_below")) - _leads()).alias("weight")))
        scored.append(shorter.select("gram", "weight", F.lit(0.0).alias("leads")))
    runs = contexts.select(F.col("context").alias("gram"), F.lit(0.0).alias("weight"), _leads().alias("leads"))
    for level in scored:
        runs = runs.unionByName(level)
    return materialize(runs.groupBy("gram").agg(F.sum("weight").alias("weight"), F.sum("leads").alias("leads")))


def _leads() -> Column:
    """What a character that never followed a context adds there: the difference of the models' logarithmic backing-off shares."""
    allow, block = (F.when(F.col(f"{v}_total") == 0, F.lit(0.0)).otherwise(
        F.log(F.col(f"{v}_kinds") / (F.col(f"{v}_total") + F.col(f"{v}_kinds")))) for v in ("allow", "block"))
    return allow - block


def score_urls(addresses: DataFrame, models: DataFrame, limits: Limits = BROADCAST) -> DataFrame:
    """(address, score) for each distinct ``address``: log-likelihood difference per character, above 0 like accepted ones.

    Runs are looked up by their own characters.  Models within ``limits``
    are broadcast; larger ones are joined by shuffle, in which the runs that
    most addresses have are spread over several tasks.
    """
    runs = _grams(addresses.select("address").distinct(), "address", "place").select(
        "address", "gram", (F.col("place") < F.length("address")).alias("followed"))
    small = broadcast_if_small(models, limits)
    if small is not models:
        found = runs.join(small, "gram", "left")
    else:
        uses = materialize(runs.groupBy("gram").count())
        often = (uses.agg(F.sum("count")).first()[0] or 0) / COMMON
        common = [r["gram"] for r in uses.where(F.col("count") > often).select("gram").collect()]  # fewer than COMMON
        salted = F.col("gram").isin(common)
        runs = runs.withColumn("salt", F.when(salted, F.pmod(F.xxhash64("address"), F.lit(SALTS)).cast("int")).otherwise(0))
        found = runs.join(models.withColumn("salt", F.explode(
            F.when(salted, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0))))), ["gram", "salt"], "left")
    start = (models.where("gram = ''").first() or {"leads": 0.0})["leads"]
    added = F.coalesce(F.col("weight") + F.when(F.col("followed"), F.col("leads")).otherwise(0.0), F.lit(0.0))
    return (found.groupBy("address").agg(F.sum(added).alias("sum"))
            .select("address", (F.col("sum") / F.length("address") + F.lit(start)).alias("score")))


def best_threshold(allow: list[float], block: list[float]) -> float | None:
    """The score that best parts two equally long lists, in the middle of the gap there; None if one is empty."""
    if not allow or not block:
        return None
    places = sorted({*allow, *block})
    right = [sum(s > at for s in allow) + sum(s <= at for s in block) for at in places]
    best = right.index(max(right))
    return (places[best] + places[min(best + 1, len(places) - 1)]) / 2


def judge_urls(pages: DataFrame, rules: list[UrlRule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score``.

    ``score`` is above 0 where the models take the URL for an accepted one
    and null where a rule decides.  A URL without host and path has nothing
    to compare and is allowed, as is every URL without a rule when the rules
    accept or reject none of the pages.  Rows with a repeated id or URL are judged alike.
    """
    host, path = url_parts(F.col(url_col))
    parsed = (pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
              .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
              .withColumn("address", F.concat("host", "path")))
    examples = materialize(parsed.where("found is not null").groupBy("address", F.col("found.verdict").alias("verdict"))
                           .agg(F.count(F.lit(1)).alias("n")))
    unseen = F.pmod(F.xxhash64("address"), F.lit(4)) == 0
    models = fit_url_models(examples.where(~unseen))
    trial = (score_urls(examples.where(unseen), models).join(examples, "address").groupBy("verdict")
             .agg(F.percentile_approx("score", [i / 100 for i in range(101)]).alias("scores")).collect())
    threshold = best_threshold(**{"allow": [], "block": [], **{r["verdict"]: r["scores"] for r in trial}})
    open_ones = parsed.where("found is null").select("address")
    scores = score_urls(open_ones, models).withColumn("score", F.col("score") - F.lit(threshold or 0.0))
    judged = parsed.join(scores.withColumnRenamed("address", "__address"),
                         F.col("found").isNull() & (F.col("address") == F.col("__address")), "left")
    by_models = F.when(F.col("score") < 0, "block").otherwise("allow") if threshold is not None else F.lit("allow")
    return judged.select(F.col("id").alias(id_col), "host", "path", "found.rule",
                         F.coalesce("found.verdict", by_models).alias("verdict"), "score")
