"""Encoding against the library the vocabulary is made for, and clustering against
comparing every vector with every centroid."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimflow.llm import bpe, centroids

# Made-up texts: repeats, control strings, capital sigma, combining marks, new letters.
ODD_TEXTS = ["", None, " \n\t", "a" * 5000, "ab" * 999 + "!", "ΟΔΟΣ ΣΑΣ", "İstanbul é é",
             "I'LL don'T it’s", "x<|endoftext|>Y<|startoftext|><|endoftext|>", "Ƛ౜x 東京123 👍👍",
             "a\x1cb\x85c​d", "!!!???...", "<|endoftext"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_BPE))


def test_ids_and_texts_equal_the_library(spark, sf_small, library):
    vocabulary = bpe.read_vocabulary()
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("text").unionByName(
        spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string"))
    coded = docs.select("text", bpe.token_ids(F.col("text"), vocabulary).alias("ids")).withColumn(
        "decoded", bpe.decoded_text(F.col("ids"), vocabulary)).collect()
    assert len(coded) >= 1000
    for row in coded:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_words_of_few_letters_and_joined_tokens(library):
    coder, rng = bpe.coder(bpe.read_vocabulary()), random.Random(2)
    tokens = [t.removesuffix("</w>") for t in coder.tokens.to_pylist()]
    words = ["".join(rng.choices("aehlot", k=rng.randint(1, 40))) for _ in range(3000)]
    words += ["".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(3000)]
    for word, encoding in zip(words, library.encode_batch(words, add_special_tokens=False)):
        assert np.frombuffer(coder.encode(word), np.int32).tolist() == encoding.ids


def test_nearest_centroid_equals_all_distances():
    rng = np.random.default_rng(1)
    for spread in (3, 200, 1 << 20):
        found = rng.integers(-spread, spread, (60, 8))
        found[7] = found[3]  # ties go to the smaller number
        vectors = np.vstack([rng.integers(-spread, spread, (500, 8)), found, np.zeros((1, 8), int)])
        every = ((vectors[:, None] - found[None]) ** 2).sum(axis=2)
        number, distance = centroids.NearestCentroid(found).search(vectors)
        assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


VECTORS = "name long, x array<float>, label int"


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(i % 3, 0.3, 3)], None) for i in range(200)]
    odd = [(900, None, 1), (901, [1.0], 1), (902, [1.0, None, 2.0], 1), (903, [1.0, math.nan, 2.0], 1),
           (904, [math.inf, 0.0, 0.0], 1), rows[0]]
    df = spark.createDataFrame(rows + odd, VECTORS).repartition(4)
    vectors = centroids.integer_vectors(df, "name", "x", dimensions=3)
    got = centroids.cluster(vectors, 5, 4, seed=2).collect()
    kept = [r[:2] for r in [*rows, rows[0]]]
    v = np.array([[math.floor(256 * float(np.float32(x))) for x in r[1]] for r in kept])
    c = centroids.first_centroids(vectors, 5, 2)
    for _ in range(4):
        near = ((v[:, None] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
        c = np.array([v[near == i].sum(axis=0) // (near == i).sum() if (near == i).any() else c[i]
                      for i in range(5)])
    every = ((v[:, None] - c[None]) ** 2).sum(axis=2)
    assert sorted((r["id"], r["cluster"], r["distance"]) for r in got) == sorted(
        (r[0], int(e.argmin()), int(e.min())) for r, e in zip(kept, every))
    assert {r["inertia"] for r in got} == {int(every.min(axis=1).sum())}


def test_clusters_of_no_vectors_and_of_components_too_large(spark):
    none = centroids.integer_vectors(spark.createDataFrame([], VECTORS), "name", "x", dimensions=1)
    assert centroids.cluster(none, 3, 2).count() == 0
    large = spark.createDataFrame([(1, [1e30], 0)], VECTORS)
    with pytest.raises(Exception, match="component is too large"):
        centroids.integer_vectors(large, "name", "x", dimensions=1).collect()
