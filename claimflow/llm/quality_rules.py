"""Quality rules whose limits adapt to each language and source.

Every text is measured once (word, symbol, capital, repeated-line and
repeated-phrase counts). Mergeable quantile sketches summarise each measure per
language and source; a document is rejected when a measure lies far outside
the middle half of its own group. The fewer documents a group has, the more its
limits lean on those of its language, and these on those of the whole corpus.

All work is native Spark expressions. A sketch has a fixed size and is combined
within each input partition first, so a source with a third of all rows sends
one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.common import BLANKS, fresh_name, let, store, words

PHRASE = 5  # words in a phrase that counts as repeated when it occurs twice
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
STEADY = 200  # documents at which a group's own limits count as much as the wider ones
SPREADS = 4.0  # accepted distance from the middle half, in widths of that half

# Measure -> the smallest width taken for its middle half. A group whose texts
# are nearly alike would otherwise reject ordinary documents.
MEASURES = {
    "word_length": 0.5,
    "symbols_per_word": 0.05,
    "capitals_per_word": 0.15,
    "duplicate_line_share": 0.1,
    "repeated_word_share": 0.05,
}


def repeated_words(w: Column, n: int = PHRASE) -> Column:
    """Words of ``w`` inside an ``n``-word phrase that occurs at least twice.

    Phrases are compared by 64-bit hash. Most texts repeat none, which the
    count of distinct phrases shows; only the others are sorted.
    """
    phrases = F.when(F.size(w) >= n, F.transform(
        F.sequence(F.lit(0), F.size(w) - n),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(n)])))

    def covered(h: Column) -> Column:
        ranked = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        starts = let(ranked, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda e, j: F.coalesce(e["h"] == F.get(s, j - 1)["h"], F.lit(False))
                     | F.coalesce(e["h"] == F.get(s, j + 1)["h"], F.lit(False))),
            lambda e: e["i"])))
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda at, j: F.least(
                F.lit(n), F.coalesce(F.get(p, j + 1) - at, F.lit(n)))),
            F.lit(0), lambda total, x: total + x))

    return let(phrases, lambda h: F.when(
        h.isNull() | (F.size(F.array_distinct(h)) == F.size(h)), 0).otherwise(covered(h)))


def counts(text: Column) -> Column:
    """Struct of the counts of one text; a NULL text has no words or lines."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_replace(line, BLANKS, "") != "")

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
            .alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
            F.size(lines).cast("long").alias("n_lines"))

    return let(words(text), of_words)


def _measures(c: Column) -> dict[str, Column]:
    per_word = F.greatest(c["n_words"], F.lit(1)).cast("double")
    return {
        "word_length": c["word_chars"] / per_word,
        "symbols_per_word": c["n_symbols"] / per_word,
        "capitals_per_word": c["n_capitals"] / per_word,
        "duplicate_line_share": c["n_dup_lines"] / F.greatest(c["n_lines"], F.lit(1)).cast("double"),
        "repeated_word_share": c["n_repeat_words"] / per_word,
    }


def base_failed(c: Column) -> Column:
    """True for texts too short or too repetitive for any group."""
    return (c["n_words"] < MIN_WORDS) | (
        100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"])


def _fences(sketch: Column, least: float) -> Column:
    """Lowest and highest accepted value: the quartiles, moved outwards by
    ``SPREADS`` times their distance or ``least``, whichever is more."""
    quartiles = F.kll_sketch_get_quantile_double(sketch, F.array(F.lit(0.25), F.lit(0.75)))
    return let(quartiles, lambda q: let(
        SPREADS * F.greatest(q[1] - q[0], F.lit(least)),
        lambda room: F.struct((q[0] - room).alias("low"), (q[1] + room).alias("high"))))


def _blend(own: Column, n: Column, wider: Column) -> Column:
    """Limits between those of ``n`` documents and wider ones, the nearer to the
    former the more documents there are."""
    def bound(k: str, end: str) -> Column:
        return ((n * own[k][end] + STEADY * wider[k][end]) / (n + STEADY)).alias(end)

    return F.struct(*[F.struct(bound(k, "low"), bound(k, "high")).alias(k) for k in MEASURES])


def group_limits(measured: DataFrame, counts_column: str, lang: str = "lang",
                 source: str = "source") -> DataFrame:
    """One row per language and source with the lowest and highest accepted
    value of each measure. NULL is a language or source of its own.

    Only documents that pass the base rules shape the limits.
    """
    c = F.col(counts_column)
    sketches = measured.where(~base_failed(c)).groupBy(
        F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(m).alias(k) for k, m in _measures(c).items()])
    sketches = store(sketches, "quality_sketches")
    merged = [F.kll_merge_agg_double(k).alias(k) for k in MEASURES]
    limits = F.struct(*[_fences(F.col(k), least).alias(k) for k, least in MEASURES.items()])

    # Two numbers per measure; without any documents there are no groups to use them.
    everywhere = sketches.groupBy().agg(F.count(F.lit(1)).alias("groups"), *merged).where(
        "groups > 0").select(limits.alias("limits")).first()
    corpus = F.struct(*[F.struct(*[F.lit(everywhere and everywhere["limits"][k][end]).cast("double").alias(end)
                                   for end in ("low", "high")]).alias(k) for k in MEASURES])
    languages = sketches.groupBy("lang").agg(F.sum("n").alias("n"), *merged).select(
        F.col("lang").alias("l"), _blend(limits, F.col("n"), corpus).alias("wider"))
    return sketches.select("lang", "source", "n", limits.alias("own")).join(
        languages, F.col("lang").eqNullSafe(F.col("l"))).select(
        "lang", "source", _blend(F.col("own"), F.col("n"), F.col("wider")).alias("limits"))


def judge(measured: DataFrame, counts_column: str, kept: str = "kept", lang: str = "lang",
          source: str = "source", stored: DataFrame | None = None) -> DataFrame:
    """``measured`` with the boolean column ``kept``: the base rules hold and
    every measure lies within the limits of the document's group.

    ``stored`` may hold the same counts, languages and sources in a table, to take
    the limits from.
    """
    shapes = measured if stored is None else stored
    limits = store(group_limits(shapes, counts_column, lang, source), "quality_limits").select(
        F.struct("lang", "source", "limits").alias(found := fresh_name(measured, "group_limits")))
    group = F.col(found)

    # One expression, because the optimizer would move its parts below the join and
    # measure the texts again there.
    def passes(c: Column) -> Column:
        good = ~base_failed(c)
        for k, m in _measures(c).items():
            good &= F.coalesce(m.between(group["limits"][k]["low"], group["limits"][k]["high"]), F.lit(True))
        return good

    return (measured.join(limits, measured[lang].eqNullSafe(group["lang"])
                          & measured[source].eqNullSafe(group["source"]), "left")
            .withColumn(kept, let(F.col(counts_column), passes)).drop(found))


def filter_documents(docs: DataFrame, text: str = "text", lang: str = "lang",
                     source: str = "source") -> DataFrame:
    """The documents that pass, with their own columns. Repeated rows are
    judged alike; an empty table gives an empty table."""
    c = fresh_name(docs, "quality_counts")
    kept = fresh_name(docs, "quality_kept")
    measured = docs.withColumn(c, counts(F.col(text)))
    # Only the counts are stored. Texts are measured again when they are judged, which
    # takes less than writing all of them a second time.
    stored = store(measured.select(lang, source, c), "quality_counts")
    return judge(measured, c, kept, lang, source, stored).where(F.col(kept)).select(*docs.columns)
