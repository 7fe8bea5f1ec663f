"""Mixing sources to target weights by hash thresholds.

Every row gets a fixed 48-bit hash. A source whose target is r times its size
gives floor(r) whole copies of every document, and the rest of its budget from
the documents below a hash threshold. The threshold is found in nested
histograms: token sums per source and hash bucket show which bucket the budget
ends in, and only that bucket is split further. No rows are sorted, and a
source with a third of all rows is summed in every task before the shuffle.

The hash depends on the row's id and text alone, so reruns agree. Rows that are
equal in both are taken together. NULL is a source of its own; a source of no
tokens gives nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.common import WORD, fresh_name, store

HASH_BITS = 48
LEVEL_BITS = (12, 18, 18)  # bits of the hash that each histogram splits by
MAX_REPEATS = 3


def n_tokens(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def mixing_hash(doc_id: Column, text: Column) -> Column:
    """A fixed number in [0, 2**48) for each row."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - HASH_BITS)


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """``sources`` (one row each) with ``weight``: the weights in turn, over the
    sources in code-point order with NULL last. One row per source is sorted."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(
        F.array(*[F.lit(float(w)) for w in weights]), rank % len(weights)))


def allot(sizes: DataFrame, budget: float | None = None,
          max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Targets of the sources in ``sizes`` (source, source_size, weight).

    The budget (default: all tokens) is shared by weight. A source stops at
    ``max_repeats`` times its size and the excess goes to the others by weight.
    In the order of (size / weight) the sources that stop come first, so one
    running sum finds the common share of the others.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("source_size") / F.col("weight"),
                               F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) if budget is None else F.lit(float(budget))
    share = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # Past the first source that fits, the running share only falls.
    first_open = F.max(F.when(share * F.col("weight") <= limit, share)).over(everything)
    return sizes.withColumn("share", share).withColumn("level", first_open).select(
        "source", "source_size",
        F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)).alias("target"))


def _digit(h: Column, used: int, bits: int) -> Column:
    return F.shiftright(h, HASH_BITS - used - bits).bitwiseAND((1 << bits) - 1)


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``copies``, the whole copies of every document, and
    ``cut``: documents whose hash is below it are taken once more.

    ``sized`` has source, size and h. Each level narrows ``prefix``, the hash
    bucket in which a source's remaining tokens (``rest``) run out.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))
                    ).otherwise(0)
    state = store(targets.withColumn("copies", copies).select(
        "source", "source_size", "target", "copies",
        (F.col("target") - F.col("copies") * F.col("source_size")).alias("rest"),
        F.lit(0).cast("long").alias("prefix")), "mix_level")
    used = 0
    for bits in LEVEL_BITS:
        key = state.select(F.col("source").alias("s"), F.col("prefix").alias("p"))
        inside = sized.join(key, F.col("source").eqNullSafe(F.col("s"))
                            & (F.shiftright("h", HASH_BITS - used) == F.col("p")), "left_semi")
        buckets = inside.groupBy(F.col("source").alias("s"), _digit(F.col("h"), used, bits).alias("b")
                                 ).agg(F.sum("size").alias("tokens"))
        running = Window.partitionBy("s").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
        buckets = buckets.withColumn("below", F.coalesce(F.sum("tokens").over(running), F.lit(0)))
        # The first bucket that the rest does not fill; at the last level a
        # bucket is one hash value and is taken when that comes nearer.
        whole = F.col("below") + F.col("tokens") * (0.5 if used + bits == HASH_BITS else 1.0)
        ends = state.join(buckets, F.col("source").eqNullSafe(F.col("s")), "left").groupBy(
            "source", "source_size", "target", "copies", "rest", "prefix").agg(
            F.min_by(F.struct("b", "below"), F.when(whole > F.col("rest"), F.col("b"))).alias("end"))
        state = store(ends.select(
            "source", "source_size", "target", "copies",
            (F.col("rest") - F.coalesce("end.below", F.lit(0))).alias("rest"),
            (F.shiftleft("prefix", bits) + F.coalesce("end.b", F.lit((1 << bits) - 1))
             ).alias("prefix")), "mix_level")
        used += bits
    return state.select("source", "source_size", "target", "copies", F.col("prefix").alias("cut"))


def plan_mix(sized: DataFrame, weights: list[float], budget: float | None = None) -> DataFrame:
    """One row per source of ``sized`` (source, size, h) with its size, target,
    whole copies and hash threshold."""
    sizes = store(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix_sizes")
    return thresholds(sized, allot(cyclic_weights(sizes, weights), budget))


def times_taken(h: Column, plan: Column) -> Column:
    """How often the mix takes a document with hash ``h``."""
    return plan["copies"] + F.when(h < plan["cut"], 1).otherwise(0)


def mix_documents(docs: DataFrame, weights: list[float], doc_id: str = "doc_id",
                  text: str = "text", source: str = "source",
                  budget: float | None = None) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, with
    the columns of ``docs``."""
    h = mixing_hash(F.col(doc_id), F.col(text))
    sized = store(docs.select(F.col(source).alias("source"), n_tokens(F.col(text)).alias("size"),
                              h.alias("h")), "mix_sized")
    plan = plan_mix(sized, weights, budget)
    name = fresh_name(docs, "mix_plan")
    plan = plan.select(F.struct(*plan.columns).alias(name))
    copies = F.when(times_taken(h, F.col(name)) > 0, F.sequence(
        F.lit(1).cast("long"), times_taken(h, F.col(name)))).otherwise(F.array().cast("array<long>"))
    return (docs.join(plan, docs[source].eqNullSafe(F.col(name)["source"]))
            .withColumn(name, F.explode(copies)).select(*docs.columns))
