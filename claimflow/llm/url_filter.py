"""URL filtering against large lists of host and path rules.

A rule is a host and the start of a path, such as ``example.com/de/``. It fits
the host and its subdomains; the longest fitting rule decides.

The rules are kept as arrays of 64-bit hashes, sorted, with the full rule beside
each hash, in shards that Spark writes to the shared folder. Every task maps the
shards into memory, finds all its candidate rules by binary search over whole
arrays, and compares the full strings, so a hash collision cannot decide.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.common import lower_ascii
from claimflow.session import work_dir

RULES_PER_SHARD = 5_000_000
SCHEMA = pa.schema([("digest", pa.uint64()), ("rule", pa.string()), ("verdict", pa.string())])


def host_and_path(url: Column) -> Column:
    """Struct of the lower-case host and the path; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.struct(lower_ascii(F.regexp_extract(url, parts, 1)).alias("host"),
                    F.regexp_extract(url, parts, 2).alias("path"))


def digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode())


@dataclass(frozen=True)
class RuleIndex:
    """Shard files in hash order, and the lengths that rule paths have."""

    shards: tuple[str, ...]
    path_lengths: tuple[int, ...]


def build_index(rules: DataFrame, rules_per_shard: int = RULES_PER_SHARD) -> RuleIndex:
    """Index of ``rules`` (host, path, verdict). Of repeated rules the
    alphabetically first verdict holds; rules without a host are left out."""
    folder = work_dir(rules.sparkSession, "url_rules")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.concat([*batches, pd.DataFrame({"rule": [], "verdict": []}, dtype=object)])
        if not len(found):
            return
        found["digest"] = np.array([digest(r) for r in found["rule"]], dtype=np.uint64)
        table = pa.Table.from_pandas(found.sort_values(["digest", "rule"]), SCHEMA,
                                     preserve_index=False).combine_chunks()
        target, base = fs.FileSystem.from_uri(folder)
        target.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.arrow"  # a repeated task writes a file of its own
        with target.open_output_stream(f"{base}/{name}") as out, pa.ipc.new_file(out, SCHEMA) as file:
            file.write_table(table, max_chunksize=len(table))
        yield pd.DataFrame({"path": [f"{folder}/{name}"]})

    clean = (rules.where(F.coalesce("host", F.lit("")) != "")
             .groupBy(lower_ascii(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"))
             .agg(F.min("verdict").alias("verdict")))
    lengths = [r[0] for r in clean.select(F.length("path")).distinct().collect()]
    shards = max(1, -(-clean.count() // rules_per_shard))
    keyed = clean.select(F.concat("host", "path").alias("rule"), "verdict")
    paths = keyed.repartition(shards, "rule").mapInPandas(write, "path string").collect()
    return RuleIndex(tuple(r["path"] for r in paths), tuple(sorted(lengths, reverse=True)))


def _map_shard(uri: str) -> pa.Table:
    """The shard mapped into memory, from a local copy if it is stored remotely."""
    source, path = fs.FileSystem.from_uri(uri)
    if isinstance(source, fs.LocalFileSystem):
        return pa.ipc.open_file(pa.memory_map(path)).read_all()
    with tempfile.NamedTemporaryFile() as copy, source.open_input_stream(path) as data:
        while piece := data.read(1 << 24):
            copy.write(piece)
        copy.flush()
        return pa.ipc.open_file(pa.memory_map(copy.name)).read_all()


def candidates(host: str, path: str, path_lengths: tuple[int, ...]) -> list[str]:
    """Every rule that could fit, the longest first; of equally long ones that
    with the longer host."""
    labels = host.split(".") if host else []
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    fits = [(len(h) + n, len(h), h + path[:n]) for h in hosts for n in path_lengths if n <= len(path)]
    return [rule for _, _, rule in sorted(fits, reverse=True)]


def longest_rule(host: Column, path: Column, index: RuleIndex) -> Column:
    """Struct of the longest fitting rule and its verdict; both NULL if none fits."""

    @F.pandas_udf("rule string, verdict string")
    def look_up(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        shards = [_map_shard(uri) for uri in index.shards]
        digests = [s["digest"].chunk(0).to_numpy() for s in shards]
        for hosts, paths in batches:
            probes = [candidates(h, p, index.path_lengths) for h, p in zip(hosts, paths)]
            flat = [rule for row in probes for rule in row]
            rows = np.repeat(np.arange(len(probes)), [len(row) for row in probes])
            keys = np.array([digest(rule) for rule in flat], dtype=np.uint64)
            rule: list[str | None] = [None] * len(probes)
            verdict: list[str | None] = [None] * len(probes)
            best = np.full(len(probes), len(flat))
            for table, sorted_keys in zip(shards, digests):
                at = np.searchsorted(sorted_keys, keys)
                ends = np.searchsorted(sorted_keys, keys, side="right")
                for i in np.flatnonzero(ends > at):
                    row = rows[i]
                    for k in range(at[i], ends[i]):
                        if i < best[row] and table["rule"][k].as_py() == flat[i]:
                            best[row] = i
                            rule[row], verdict[row] = flat[i], table["verdict"][k].as_py()
            yield pd.DataFrame({"rule": pd.Series(rule, dtype=object),
                                "verdict": pd.Series(verdict, dtype=object)})

    return look_up(host, path)


def judge_urls(pages: DataFrame, index: RuleIndex, url: str = "url", default: str = "allow",
               into: str = "judged") -> DataFrame:
    """``pages`` with the column ``into``: host, path, rule and verdict. URLs
    that no rule fits get the default verdict and a NULL rule."""
    parts = host_and_path(F.col(url))
    found = longest_rule(parts["host"], parts["path"], index)
    return pages.withColumn(into, F.struct(parts.alias("parts"), found.alias("found"))).withColumn(
        into, F.struct(F.col(into)["parts"]["host"].alias("host"), F.col(into)["parts"]["path"].alias("path"),
                       F.col(into)["found"]["rule"].alias("rule"),
                       F.coalesce(F.col(into)["found"]["verdict"], F.lit(default)).alias("verdict")))
