"""Mix sources to target shares by repeating and leaving out documents.

Entropy balancing looks for document rates as close as possible to one copy
each (in relative entropy) under which every source yields its target number of
words. The solution tilts the rates exponentially with a document's size,
``min(cap, exp(tilt * size / mean size))``, with one tilt per source, the
minimum of a convex dual. Newton steps find the tilts from a table of counts by
source and size, and the rates are then rounded to whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sqlweave.llm.shared import shipped, stored

WORD = r"[^\x20\x09-\x0D]+"
# Steps of the two-level search for the rounding threshold.
_STEPS = 4096


def word_count(text_col: str = "text") -> F.Column:
    """Words of a text, parted by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: Sequence[float], cap: int) -> DataFrame:
    """Words each source should give: source, source_size and target.

    ``sized`` has source and size. Sources in order of their code points take
    the weights in turn and share all words by them. No target is above ``cap``
    times its source; what that leaves over is shared by weight again, which
    ends at one common level: ``min(cap * size, weight * level)``.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.pmod(F.row_number().over(Window.orderBy("source")) - 1, F.lit(len(weights)))
    weighed = sources.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[place])
    limit = F.lit(cap) * F.col("source_size")
    everything = Window.partitionBy()
    upto = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, 0)
    words, weight = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    rest = weight - F.sum("weight").over(upto)
    levels = weighed.withColumns(
        {"even": words / weight, "after": F.when(rest > 1e-9, (words - F.sum(limit).over(upto)) / rest)}
    )
    level = F.greatest("even", F.max("after").over(everything))
    return levels.select(
        "source", "source_size", F.least(limit.cast("double"), F.col("weight") * level).alias("target")
    )


def _rate(cap: int) -> F.Column:
    """Copies wanted of a document, before rounding."""
    return F.least(F.lit(float(cap)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(50.0))))


def _newton_step(counts: DataFrame, state: DataFrame, cap: int) -> DataFrame:
    """One safeguarded Newton step on the dual of every source; ``error`` is the relative miss before it."""
    words = F.col("n") * F.col("size")
    slope = F.when(F.col("rate") < cap, words * F.col("rate") * F.col("size") / F.col("mean")).otherwise(0.0)
    sums = (
        counts.join(shipped(state), "source")
        .withColumn("rate", _rate(cap))
        .groupBy("source", "target", "mean", "tilt", "low", "high")
        .agg(F.sum(words * F.col("rate")).alias("got"), F.sum(slope).alias("slope"))
    )
    low = F.when(F.col("got") < F.col("target"), F.col("tilt")).otherwise(F.col("low"))
    high = F.when(F.col("got") > F.col("target"), F.col("tilt")).otherwise(F.col("high"))
    step = F.col("tilt") - F.col("got") * F.log(F.col("got") / F.col("target")) / F.nullif(F.col("slope"), F.lit(0.0))
    error = F.abs(F.col("got") / F.col("target") - 1)
    tilt = (
        F.when(error < 1e-12, F.col("tilt"))
        .when((step > low) & (step < high), step)
        .otherwise((low + high) / 2)
    )
    return sums.select(
        "source", "target", "mean", tilt.alias("tilt"), low.alias("low"), high.alias("high"), error.alias("error")
    )


def source_tilts(sized: DataFrame, targets: DataFrame, cap: int, tolerance: float = 1e-6, steps: int = 60) -> DataFrame:
    """The tilt of every source with words: source, mean and tilt."""
    counts = stored(sized.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mix-sizes")
    means = counts.groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"))
    ratio = F.col("target") / F.col("source_size")
    top = F.col("mean") * F.log(F.lit(float(cap)))  # every document at the cap
    full = ratio >= cap * (1 - 1e-12)
    state = targets.where("target > 0").join(means, "source").select(
        "source",
        "target",
        "mean",
        F.when(full, top).otherwise(F.log(ratio)).alias("tilt"),
        F.when(ratio < 1, F.col("mean") * F.log(ratio)).otherwise(0.0).alias("low"),
        F.when(ratio > 1, top).otherwise(0.0).alias("high"),
    )
    state = stored(state, "mix-tilts")
    for _ in range(steps):
        tried, state = state, stored(_newton_step(counts, state, cap), "mix-tilts")
        if (state.agg(F.max("error")).first()[0] or 0.0) < tolerance:
            return tried.select("source", "mean", "tilt")
    return state.select("source", "mean", "tilt")


def _thresholds(rated: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the cut below which ``drawn`` earns a document one more copy, so that words meet the target.

    Two passes over sums by step narrow the cut to 1/16,777,216, so no source
    is ever sorted as a whole.
    """
    wanted = rated.groupBy("source").agg(F.sum(F.col("whole") * F.col("size")).alias("given"))
    wanted = targets.join(wanted, "source").select("source", (F.col("target") - F.col("given")).alias("wanted"))
    open_rows = rated.where("part > 0")
    ordered = Window.partitionBy("source").orderBy("step")

    def narrowed(rows: DataFrame, step: F.Column) -> DataFrame:
        sums = rows.withColumn("step", step.cast("int")).groupBy("source", "step").agg(F.sum("size").alias("words"))
        return sums.withColumn("upto", F.sum("words").over(ordered))

    coarse_step = (F.col("drawn") + 1) * (_STEPS / 2)
    coarse = narrowed(open_rows, coarse_step).join(wanted, "source")
    crossing = stored(
        coarse.where("upto >= wanted")
        .groupBy("source", "wanted")
        .agg(F.min(F.struct("step", (F.col("upto") - F.col("words")).alias("before"))).alias("at"))
        .select("source", "wanted", F.col("at.step").alias("coarse"), F.col("at.before").alias("before")),
        "mix-thresholds",
    )
    inside = open_rows.join(shipped(crossing), "source").where(coarse_step.cast("int") == F.col("coarse"))
    fine = narrowed(inside, (coarse_step - F.col("coarse")) * _STEPS).join(crossing, "source")
    miss = F.abs(F.col("before") + F.col("upto") - F.col("wanted"))
    best = fine.groupBy("source").agg(F.min(F.struct(miss.alias("miss"), "step")).alias("best"))
    cut = F.when(
        F.abs(F.col("before") - F.col("wanted")) <= F.col("best.miss"), F.col("coarse").cast("double")
    ).otherwise(F.col("coarse") + (F.col("best.step") + 1) / _STEPS)
    return wanted.join(crossing.drop("wanted"), "source", "left").join(best, "source", "left").select(
        "source", F.when(F.col("coarse").isNull(), F.lit(2.0 * _STEPS)).otherwise(cut).alias("cut")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    cap: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often each document goes into the mix.

    Returns one row per document: the id column, size (words), source_size,
    target (words wanted of its source), copies (0 to ``cap``) and taken (size
    times copies). A null source is a source of its own, sorted last. Which
    documents of equal rate get the extra copy depends on a hash of the id
    alone, so reruns agree. Documents without words get one copy. Words taken
    miss a source's target by about one document at most.
    """
    name = F.when(F.col(source_col).isNull(), F.lit(">")).otherwise(F.concat(F.lit("="), F.col(source_col)))
    sized = stored(
        docs.select(F.col(id_col).alias("id"), name.alias("source"), word_count(text_col).alias("size")), "mix-words"
    )
    targets = stored(source_targets(sized, weights, cap), "mix-targets")
    tilts = stored(source_tilts(sized, targets, cap), "mix-tilts")
    rate = F.when(F.col("size") == 0, 1.0).otherwise(_rate(cap))
    luck = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / float(1 << 40)
    rated = (
        sized.join(shipped(tilts), "source", "left")
        .withColumn("rate", F.coalesce(rate, F.lit(0.0)))
        .withColumn("whole", F.floor("rate"))
        .withColumn("part", F.col("rate") - F.col("whole"))
        .withColumn("drawn", luck - F.col("part"))
    )
    plan = stored(targets.join(_thresholds(rated, targets), "source", "left"), "mix-plan")
    more = (F.col("part") > 0) & ((F.col("drawn") + 1) * (_STEPS / 2) < F.col("cut"))
    copies = (F.col("whole") + F.coalesce(more, F.lit(False)).cast("int")).cast("int")
    return (
        rated.join(shipped(plan), "source")
        .withColumn("copies", copies)
        .select(
            F.col("id").alias(id_col), "size", "source_size", "target",
            (F.col("size") * F.col("copies")).alias("taken"), "copies",
        )
    )
