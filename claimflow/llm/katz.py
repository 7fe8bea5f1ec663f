"""Katz backoff language model: word n-grams counted, discounted and applied by
Spark.

The probability of a word after the word before it is its discounted share of
that history, if training texts contain the pair; otherwise it is the word's own
discounted share times the history's backoff weight. The weight is exactly the
mass that discounting freed, divided by the mass of the words never seen after
the history, so the probabilities of all words sum to one. Words never seen in
training form one class, which gets the mass freed from single words.

Counts up to ``DISCOUNTED`` are discounted by Good and Turing's estimate. Larger
ones lose ``LARGE_LOSS`` of one occurrence, which leaves every history some mass.

N-grams are counted over blocks of documents (see ``word_blocks``), so no task
holds more than a block or a slice of the model. Sums per history and backoff
weights are ordinary Spark tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.common import store
from claimflow.llm.word_blocks import Block, answered, mix, pack_blocks, sums_of, total_counts

DISCOUNTED = 5
LARGE_LOSS = 0.05
END = xxhash.xxh64_intdigest(b" end")  # no word holds a space
START = xxhash.xxh64_intdigest(b" start")


@dataclass
class _Grams:
    """Distinct n-grams of a block in hash order: hash, place of each token's
    n-gram, and count in training texts."""

    keys: np.ndarray
    places: np.ndarray
    counts: np.ndarray


class _Tokens:
    """A block's tokens, one end token after each text, with their histories."""

    def __init__(self, block: Block):
        self.lengths = block.lengths + 1
        ends = np.cumsum(self.lengths) - 1
        self.doc = np.repeat(np.arange(len(self.lengths)), self.lengths)
        inner = np.ones(len(self.doc), bool)
        inner[ends] = False
        self.word = np.full(len(self.doc), END, np.uint64)
        self.word[inner] = block.words
        self.first = np.zeros(len(self.doc), bool)
        self.first[ends - self.lengths + 1] = True
        self.history = np.where(self.first, np.uint64(START), np.roll(self.word, 1))
        self.trained = block.marked[self.doc]

    def grams(self, order: int) -> _Grams:
        found = self.word if order == 1 else mix(self.history, self.word)
        keys, places = np.unique(found, return_inverse=True)
        return _Grams(keys, places, np.bincount(places[self.trained], minlength=len(keys)))


def _ngrams(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    tokens = _Tokens(block)
    return [(g.keys, g.counts) for g in (tokens.grams(1), tokens.grams(2))]


@dataclass(frozen=True)
class Discounts:
    """Distinct n-grams and occurrences of one length, and the share that each
    count up to ``DISCOUNTED`` keeps."""

    distinct: int
    occurrences: int
    kept: tuple[float, ...]

    @staticmethod
    def estimate(stats: np.ndarray) -> Discounts:
        """Katz's discounts from the counts of counts; where these are too
        irregular, every count loses the same part of one occurrence."""
        distinct, occurrences, *n = (int(x) for x in stats)
        k, kept = DISCOUNTED, []
        if all(n):
            common = (k + 1) * n[k] / n[0]
            if common != 1:
                kept = [((r + 1) * n[r] / (r * n[r - 1]) - common) / (1 - common) for r in range(1, k + 1)]
        if not kept or not all(0 < d < 1 for d in kept):
            loss = n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else 0.5
            kept = [(r - loss) / r for r in range(1, k + 1)]
        return Discounts(distinct, occurrences, tuple(kept))

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        kept = np.array([0.0, *self.kept])
        small = np.minimum(counts, DISCOUNTED)
        return np.where(counts <= DISCOUNTED, counts * kept[small], counts - LARGE_LOSS)


def score_documents(docs: DataFrame, training: Column, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Scores of all ``docs`` by the model of those where ``training`` holds.

    Returns one row per document: doc_id, trained, n_tokens, n_known (tokens
    that occur in training), train_tokens, base_score (log10 probability by word
    counts plus one) and score (log10 probability by the model). An empty or
    NULL text is its end token. With nothing to train on, every token is unknown
    and certain, so scores are 0.
    """
    blocks = pack_blocks(docs, doc_id, text, training)
    slices = max(1, blocks.count())
    counts = total_counts(blocks, slices, _ngrams)
    sums = sums_of(counts, 0)
    single, pair = Discounts.estimate(sums), Discounts.estimate(sums_of(counts, 1))
    n, v = single.occurrences, single.distinct
    known_mass = 0.0
    if n:
        low = sums[2:2 + DISCOUNTED]
        r = np.arange(1, DISCOUNTED + 1)
        known_mass = float((single.discounted(r) * low).sum() + n - (r * low).sum()
                           - LARGE_LOSS * (v - low.sum())) / n
    unknown = 1 - known_mass

    columns = ("kind string, row long, doc_id long, trained boolean, n_tokens long, n_known long, "
               "base_score double, score double, history long, times long, freed double, lower double")

    def score(packed: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        source = Block(packed.iloc[0])
        block = _Tokens(source)
        words, pairs = block.grams(1), block.grams(2)
        word_total, _ = answered(words.keys, words.counts, answers, 0, slices)
        pair_total, owned = answered(pairs.keys, pairs.counts, answers, 1, slices)
        count = word_total[words.places]
        lower = np.where(word_total > 0, single.discounted(word_total) / max(n, 1), unknown)[words.places]
        # A history occurs as often as its word; a start as often as an end.
        before = np.where(block.first, np.uint64(END), block.history)
        at = np.minimum(np.searchsorted(words.keys, before), len(words.keys) - 1)
        history_count = word_total[at]
        seen = pair_total[pairs.places]
        share = pair.discounted(seen) / np.maximum(history_count, 1)
        # Histories that training lacks leave the word's own probability as it is.
        backs_off = (seen == 0) & (history_count > 0)
        logs = np.log10(np.where(seen > 0, share, lower))
        docs_n = len(block.lengths)

        def per_doc(values: np.ndarray) -> np.ndarray:
            return np.bincount(block.doc, values, minlength=docs_n)

        rows = source.rows()
        documents = pd.DataFrame({
            "kind": "document", "row": rows, "doc_id": pd.array(source.doc_ids, "Int64"),
            "trained": source.marked, "n_tokens": block.lengths, "n_known": per_doc(count > 0).astype(int),
            "base_score": per_doc(np.log10((count + 1) / (n + v + 1))), "score": per_doc(logs)})

        # One row per history: what its pairs take from the full mass, and from the lower one.
        token = np.zeros(len(pairs.keys), np.int64)
        token[pairs.places] = np.arange(len(pairs.places))
        token = token[owned]
        name, place = np.unique(block.history[token], return_inverse=True)
        histories = pd.DataFrame({
            "kind": "history", "history": name.view(np.int64),
            "freed": np.bincount(place, share[token], minlength=len(name)),
            "lower": np.bincount(place, lower[token], minlength=len(name))})

        asked = pd.DataFrame({"row": rows[block.doc[backs_off]],
                              "history": block.history[backs_off].view(np.int64)})
        asked = asked.value_counts(sort=False).rename("times").reset_index().assign(kind="backoff")
        names = [c.split()[0] for c in columns.split(", ")]
        kinds = {c.split()[0]: {"long": "Int64", "double": "Float64", "boolean": "boolean"}.get(
            c.split()[1], "object") for c in columns.split(", ")}
        return pd.concat([x.reindex(columns=names).astype(kinds) for x in (documents, histories, asked)])

    answers = counts.where("block >= 0")
    found = store(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, columns), "lm_scores")
    weights = found.where("kind = 'history'").groupBy("history").agg(
        F.log10((1 - F.sum("freed")) / (1 - F.sum("lower"))).alias("weight"))
    backoffs = found.where("kind = 'backoff'").select("row", "history", "times").join(
        weights, "history").groupBy("row").agg(F.sum(F.col("times") * F.col("weight")).alias("backoff"))
    return found.where("kind = 'document'").select(
        "row", "doc_id", "trained", "n_tokens", "n_known", "base_score", "score").join(
        backoffs, "row", "left").select(
        "doc_id", "trained", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        "base_score", (F.col("score") + F.coalesce("backoff", F.lit(0.0))).alias("score"))
