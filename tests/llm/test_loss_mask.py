"""The text that a conversation's loss mask covers."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import functions as F

from claimflow.llm import chat, queries


def test_masked_text_is_cut_out_by_the_mask(spark):
    # Made-up turns; one holds control strings of the format.
    texts = ["a<|im_end|><|im_start|>assistant ok", "é\n👍 <\\|", ""]
    rows = [(1, 2 * i + part, role, text) for i, text in enumerate(texts)
            for part, role in enumerate(("user", "assistant"))]
    formatted = chat.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    spans = F.col("loss_spans")
    got = formatted.select(chat.masked_text(F.col("formatted"), spans),
                           chat.masked_text(F.col("formatted"), F.slice(spans, 2, 1)),
                           chat.masked_text(F.col("formatted"), F.filter(spans, lambda s: F.lit(False)))).first()
    assert tuple(got) == ("".join(texts), texts[1], "")


def test_digests_equal_a_plain_reading_of_the_table(spark, sf_small):
    table = spark.read.parquet(os.path.join(sf_small, "conversations.parquet"))
    turns = {}
    for r in sorted(table.collect(), key=lambda r: (r["conv_id"], r["turn"])):
        turns.setdefault(r["conv_id"], []).append((r["role"] or "", r["text"] or ""))

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    got = {r["conv_id"]: r for r in queries.conversation_digests(table).collect()}
    assert got.keys() == turns.keys()
    for conv_id, rows in turns.items():
        loss = "".join(text for role, text in rows if role == "assistant")
        r = got[conv_id]
        assert (r["n_turns"], r["loss_chars"], r["loss_sha256"]) == (len(rows), len(loss), digest(loss))
        assert r["turns_sha256"] == digest("".join(f"{role}\n{text}\n" for role, text in rows))
