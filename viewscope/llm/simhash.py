"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints at most ``2 r`` bits apart have a value in the middle that is within ``r``
bits of both.  So every distinct fingerprint stands for all its variants within ``r`` bits,
equal variants meet, and the fingerprints that meet are checked and linked.  Variants are
dealt to tasks by their leading bits; a fingerprint is sent once to each prefix that any of
its variants has, and the rest of the variants are made there, which moves about thirty rows
a fingerprint instead of two thousand.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewscope.llm.shared import connected_components, map_text, read_table, stage_table

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Variants made at once in a task: about 100 MB with their owners and sorting order.
VARIANTS = 4_000_000


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *stops[:-1].tolist()][:max(1, len(words) - shingle_words + 1)]
    ends = (stops[shingle_words - 1:] if len(words) >= shingle_words else stops[-1:]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts, ends.tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):  # bounds the memory of very long texts
        counts += np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, shingle_words: int, text_column: str = "text") -> DataFrame:
    """Add ``simhash``: the fingerprint of each whole text as a signed 64-bit number."""
    def start():
        return lambda texts: [pa.array(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))]

    return map_text(docs, text_column, [T.StructField("simhash", T.LongType())], start)


def flips(bits: int, most: int) -> list[np.ndarray]:
    """For 0 to ``most``: all masks of ``bits`` low bits with so many bits set."""
    return [np.array([sum(1 << i for i in c) for c in combinations(range(bits), n)], np.uint64) for n in range(most + 1)]


def meetings(values: np.ndarray, left: np.ndarray, owners: np.ndarray, bits: int):
    """Pairs of owners whose values share a variant.

    ``values`` may still change in ``left`` of their low ``bits`` bits.  All owners of a variant
    are close to each other, so each is paired only with the next one.  More variants than a
    task should hold at once are split by the next bit.
    """
    sizes = [sum(math.comb(bits, n) for n in range(r + 1)) for r in range(int(left.max(initial=0)) + 1)]
    if sum(int((left == r).sum()) * size for r, size in enumerate(sizes)) > VARIANTS and bits:
        bit = np.uint64(1 << (bits - 1))
        for side in (np.uint64(0), bit):
            other = (values & bit) != side
            inside = ~other | (left > 0)
            yield from meetings(values[inside] & ~bit, (left - other)[inside], owners[inside], bits - 1)
        return
    masks = flips(bits, len(sizes) - 1)
    made, of = [], []
    for r in range(len(sizes)):
        own = left == r
        for mask in masks[:r + 1]:
            made.append((values[own, None] ^ mask).ravel())
            of.append(np.repeat(owners[own], len(mask)))
    made, of = np.concatenate(made), np.concatenate(of)
    order = np.argsort(made)
    made, of = made[order], of[order]
    same = made[1:] == made[:-1]
    if same.any():
        yield np.unique(np.stack([of[:-1][same], of[1:][same]], 1), axis=0)


def forest(pairs: np.ndarray, size: int) -> np.ndarray:
    """The smallest index that each of ``size`` indexes can reach over ``pairs``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
        new = root.copy()
        np.minimum.at(new, root[pairs[:, 0]], low)
        np.minimum.at(new, root[pairs[:, 1]], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def link_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links between distinct fingerprints that connect all those within ``max_distance`` bits.

    ``prints`` has the distinct values in ``simhash``; ``max_distance`` must be even.  The
    result (``a``, ``b``) joins everything that is within the distance, directly or over
    others, with at most one link for each fingerprint and prefix instead of all pairs.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be even: half of it is the radius of a ball")
    radius = max_distance // 2
    ball = sum(math.comb(64, n) for n in range(radius + 1))
    prefix = min(24, max(0, math.ceil(math.log2(max(1, prints.count() * ball / VARIANTS)))))
    near = [(int(m), radius - n) for n, masks in enumerate(flips(prefix, min(radius, prefix))) for m in masks]
    masks = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(r).alias("left")) for m, r in near])
    top = F.shiftrightunsigned("simhash", 64 - prefix) if prefix else F.lit(0).cast("long")
    dealt = (prints.select("simhash", F.explode(masks).alias("m"))
             .select("simhash", top.bitwiseXOR(F.col("m.mask")).alias("prefix"), F.col("m.left").alias("left")))
    low = np.uint64((1 << (64 - prefix)) - 1)

    def link(group: pd.DataFrame) -> pd.DataFrame:
        full = group["simhash"].to_numpy(np.int64).view(np.uint64)
        pairs = [p[np.bitwise_count(full[p[:, 0]] ^ full[p[:, 1]]) <= max_distance]
                 for p in meetings(full & low, group["left"].to_numpy(np.int64), np.arange(len(full)), 64 - prefix)]
        if not pairs:
            return pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
        root = forest(np.concatenate(pairs), len(full))
        linked = root != np.arange(len(full))
        return pd.DataFrame({"a": full[linked].view(np.int64), "b": full[root[linked]].view(np.int64)})

    return dealt.groupBy("prefix").applyInPandas(link, "a long, b long")


def group_documents(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Groups of near-duplicate documents.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash`` (of the text, to tell
    documents with a repeated or null id apart), ``simhash`` and ``component_id``, the smallest
    id among the documents reachable over fingerprints at most ``max_distance`` bits apart.
    Texts without words share the fingerprint 0; a group without any id has a null one.
    """
    own = stage_table(add_fingerprints(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), shingle_words)
                      .drop("text"), "fingerprints")
    prints = stage_table(own.groupBy("simhash").agg(F.min("doc_id").alias("lowest_id")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(prints, max_distance), "a", "b")
    group = F.coalesce("component", "simhash")
    placed = stage_table(prints.join(groups, prints["simhash"] == groups["node"], "left").select("simhash", "lowest_id", group.alias("group")),
                         "fingerprint-groups")
    lowest = placed.groupBy("group").agg(F.min("lowest_id").alias("component_id"))
    named = stage_table(placed.join(lowest, "group").select("simhash", "component_id"), "named-fingerprints")
    return own.join(named, "simhash").select("doc_id", "text_hash", "simhash", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one document of each group stays.

    It is the one with the smallest id; of rows that share that id (or have none), the one with
    the smallest text hash, once.  Columns are as in ``docs``.
    """
    groups = group_documents(docs, shingle_words, max_distance)
    # Groups without an id are told apart by their own fingerprint's lowest text hash.
    first = (groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("simhash")).alias("own"))
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")))
    stay = stage_table(first.select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash")), "kept-documents")
    hashed = docs.withColumn("__text_hash", F.xxhash64("text"))
    return (hashed.join(stay, hashed["doc_id"].eqNullSafe(stay["kept_id"]) & (hashed["__text_hash"] == stay["kept_hash"]), "left_semi")
            .dropDuplicates(["doc_id", "__text_hash"]).drop("__text_hash"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = group_documents(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
