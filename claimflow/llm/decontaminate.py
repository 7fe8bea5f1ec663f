"""Finding benchmark passages in training documents by spaced seeds.

A seed is a window of ``SPAN`` words of which a fixed mask ignores some, so a
word changed at an ignored place does not hide the match. Benchmark texts and
documents are hashed at every position. Each meeting is then verified: the
benchmark text is laid over the document where the seeds met, and some
``OVERLAP`` consecutive words must agree in at least ``AGREE`` of them, or the
same share of a shorter benchmark text. Benchmark texts with fewer than ``SPAN``
words have one seed, all their words, and must occur whole.

Everything is native Spark. Documents are read once and not shuffled: where a
seed meets, only the words under the benchmark text are cut out, and equal
cuttings of a document are verified once, however often it repeats them. Seeds
of the benchmark are sent to the tasks in blocks of bounded size; a larger
benchmark takes more passes over the documents.

Words are compared in lower case. NULL and empty texts match nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.common import fresh_name, let, store, words

SPAN = 9
MASKS = ("111011011", "110101111", "101111101")
OVERLAP = 12
AGREE = 10
SEEDS_PER_BLOCK = 1_000_000


def with_seeds(texts: DataFrame, masks: Sequence[str]) -> DataFrame:
    """A row for every mask at every word ``at`` of the word array ``w``, with the
    hash ``seed`` of the words that the mask uses; NULL where it passes the end."""
    def seed(mask: str) -> Column:
        used = [F.get("w", F.col("at") + i) for i, use in enumerate(mask) if use == "1"]
        return F.when(F.col("at") + len(mask) <= F.size("w"), F.xxhash64(F.lit(int(mask, 2)), *used))

    # The outer forms keep Spark from splitting every text once more to filter out empty ones.
    # Positions become rows before they are hashed, so that the hashing is compiled.
    places = F.when(F.size("w") > 0, F.sequence(F.lit(0), F.size("w") - 1))
    return texts.select("*", F.explode_outer(places).alias("at")).select(
        "*", F.explode_outer(F.array(*map(seed, masks))).alias("seed"))


def benchmark_seeds(items: DataFrame, short: Sequence[int]) -> DataFrame:
    """Distinct seeds of benchmark texts (item, w), with their offset and the
    text's length; ``short`` lists the lengths below ``SPAN`` that occur."""
    parts = [with_seeds(items.where(F.size("w") >= SPAN), MASKS)]
    parts += [with_seeds(items.where(F.size("w") == n), ["1" * n]) for n in short]
    return reduce(DataFrame.unionByName, parts).where("seed IS NOT NULL").select(
        "seed", "item", F.col("at").alias("offset"), F.size("w").alias("item_words")).distinct()


def agreement(cutting: Column, item: Column, skipped: Column) -> Column:
    """Struct of the words that agree when ``cutting`` lies over ``item`` from word
    ``skipped`` on: in all, and at most within ``OVERLAP`` consecutive words."""
    same = F.transform(cutting, lambda word, i: F.when(F.get(item, skipped + i) == word, 1).otherwise(0))

    def total(bits: Column) -> Column:
        return F.aggregate(bits, F.lit(0), lambda n, bit: n + bit)

    return let(same, lambda bits: F.struct(
        total(bits).alias("words"),
        F.array_max(F.transform(F.sequence(F.lit(1), F.greatest(F.size(bits) - OVERLAP + 1, F.lit(1))),
                                lambda at: total(F.slice(bits, at, OVERLAP)))).alias("densest")))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark text that it contains.

    Returns doc_id, text_hash (which tells documents of equal id apart), item,
    item_words (how many the item has) and matched_words (how many of them agree
    in the best place).
    """
    items = benchmark.select(F.col(item_id).alias("item"), words(F.lower(item_text)).alias("w"))
    short = [r.n for r in items.select(F.size("w").alias("n")).where(f"n > 0 AND n < {SPAN}").distinct().collect()]
    found = store(benchmark_seeds(items, short), "benchmark_seeds")
    blocks = max(1, -(-found.count() // SEEDS_PER_BLOCK))
    seeded = with_seeds(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                                    words(F.lower(text)).alias("w")), [*MASKS, *("1" * n for n in short)])
    start = F.col("at") - F.col("offset")
    skipped = F.greatest(-start, F.lit(0))
    cuttings = [seeded.join(F.broadcast(found.where(F.pmod(F.xxhash64("seed"), F.lit(blocks)) == block)), "seed")
                .select("doc_id", "text_hash", "item", skipped.alias("skipped"), F.slice(
                    "w", F.greatest(start, F.lit(0)) + 1, F.col("item_words") - skipped).alias("cutting"))
                for block in range(blocks)]
    places = store(reduce(DataFrame.unionByName, cuttings).distinct(), "benchmark_places")
    return (places.join(items, "item")
            .select("doc_id", "text_hash", "item", F.size("w").alias("item_words"),
                    agreement(F.col("cutting"), F.col("w"), F.col("skipped")).alias("agree"))
            .where(OVERLAP * F.col("agree.densest") >= AGREE * F.least("item_words", F.lit(OVERLAP)))
            .groupBy("doc_id", "text_hash", "item").agg(F.max("item_words").alias("item_words"),
                                                        F.max("agree.words").alias("matched_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """The documents without any benchmark passage. Rows equal in id and text
    are judged alike."""
    hits = find_overlaps(docs, benchmark, doc_id, text).select("doc_id", "text_hash").distinct()
    hit = fresh_name(docs, "contaminated")
    hits = store(hits.select(F.struct("doc_id", "text_hash").alias(hit)), "contaminated")
    return docs.join(hits, docs[doc_id].eqNullSafe(F.col(hit)["doc_id"])
                     & (F.xxhash64(docs[text]) == F.col(hit)["text_hash"]), "left_anti")
