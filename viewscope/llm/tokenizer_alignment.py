"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the text falls
into parts that can be aligned on their own.  So a text is divided: a shared end near the middle
of the tokens is found by bisection, then both halves are divided alike, until a part has no
shared end inside.  Such a part is a group, and each of its tokens is linked with each token of
the other tokenizer in it.

How many documents of the corpus hold a linked pair tells likely partners from chance ones, as
needed to carry embeddings or probabilities from one vocabulary over to another.  The commonest
pairs, a bounded number, are looked up by broadcast; the rest are joined.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewscope.llm.byte_bpe import rank_path, read_ranks
from viewscope.llm.shared import map_text, read_table, stage_table
from viewscope.llm.token_ids import byte_encoder

PIECE_FILE = "piece_bpe_32k.model"
# Pairs that are looked up by broadcast: at most so many, about 10 MB.
COMMON_PAIRS = 500_000
# Groups with more links are first reduced to their different tokens.
LARGE_GROUP = 4096


def piece_bytes(model) -> list[bytes]:
    """The bytes each piece stands for: U+2581 is a space, and <0x0A> the byte 10."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if re.fullmatch(r"<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]


def ends_near_middle(ours: np.ndarray, theirs: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """For each part a shared end inside it: the tokens of both that end there, or -1 without one.

    A part reaches from tokens i and k to tokens j and n, which end together.  The search goes
    from its middle to its end, then from the middle to its start; each side leaps by bisection
    to where the other one is.
    """
    i, j, k, n = parts.T
    found = np.full((len(parts), 2), -1)
    a, left = (i + j) // 2, np.flatnonzero((i < j) & (k < n))
    rest = []
    while len(left):
        b = np.searchsorted(theirs, ours[a[left]])
        same, last = theirs[b] == ours[a[left]], a[left] >= j[left]
        hit = same & ~last
        found[left[hit]] = np.stack([a[left], b], 1)[hit]
        rest.append(left[last])
        left, b = left[~same & ~last], b[~same & ~last]
        a[left] = np.searchsorted(ours, theirs[b])
    left = np.concatenate([*rest, np.zeros(0, np.int64)])
    a[left] = (i + j)[left] // 2 - 1
    while len(left := left[a[left] >= i[left]]):
        b = np.searchsorted(theirs, ours[a[left]], "right") - 1
        same, none = theirs[b] == ours[a[left]], b < k[left]
        hit = same & ~none
        found[left[hit]] = np.stack([a[left], b], 1)[hit]
        left, b = left[~same & ~none], b[~same & ~none]
        a[left] = np.searchsorted(ours, theirs[b], "right") - 1
    return found


def shared_cuts(ours: np.ndarray, theirs: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The tokens of both sides that end together, in order, for many texts at once.

    ``ours`` and ``theirs`` are the ends of all tokens, ascending through all texts, and the rows
    of ``texts`` the last token of each text on both sides, which end together.
    """
    parts = np.stack([np.concatenate([[0], texts[:-1, 0] + 1]), texts[:, 0], np.concatenate([[0], texts[:-1, 1] + 1]), texts[:, 1]], 1)
    cuts = []
    while len(parts):
        found = ends_near_middle(ours, theirs, parts)
        cut = found[:, 0] >= 0
        cuts.append(parts[~cut][:, [1, 3]])
        (i, j, k, n), (a, b) = parts[cut].T, found[cut].T
        parts = np.concatenate([np.stack([i, a, k, b], 1), np.stack([a + 1, j, b + 1, n], 1)])
    return np.sort(np.concatenate(cuts), axis=0)


def aligner(tokens: list[bytes], model_bytes: bytes):
    """The function that aligns a list of texts.

    It returns both sides' ids and the sizes of the groups, each as one array for all texts, and
    for each text how many of these are its own.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=model_bytes)
    encode, pieces = byte_encoder(tokens).encode_ordinary, piece_bytes(model)
    lengths, sizes = np.array([len(t) for t in tokens]), np.array([len(p) for p in pieces])

    def align_texts(texts: list[str | None]) -> tuple[np.ndarray, ...]:
        ours, theirs = [], []
        for text in texts:
            ids = model.encode(text, num_threads=1) if text else []
            whole = ids and b"".join([pieces[i] for i in ids]) == b" " + text.encode()
            ours.append(np.array(encode(" " + text) if whole else [], np.int64))
            theirs.append(np.array(ids if whole else [], np.int64))
        counts = np.array([[len(a), len(b)] for a, b in zip(ours, theirs)])
        ours, theirs = np.concatenate(ours), np.concatenate(theirs)
        lasts = np.cumsum(counts, axis=0)[counts[:, 0] > 0] - 1
        cuts = shared_cuts(np.cumsum(lengths[ours]), np.cumsum(sizes[theirs]), lasts) if len(lasts) else np.zeros((0, 2), np.int64)
        groups = np.diff(np.searchsorted(cuts[:, 0], np.cumsum(counts[:, 0])), prepend=0)
        group_sizes = np.diff(cuts, axis=0, prepend=-1)
        return ours, theirs, group_sizes[:, 0], group_sizes[:, 1], np.column_stack([counts, groups, groups])

    return align_texts


def shared_aligner(docs: DataFrame, tokenizer_dir: str | None):
    """The arguments of ``aligner``, which only the Spark driver reads, for all tasks."""
    path = rank_path(tokenizer_dir)
    with open(os.path.join(os.path.dirname(path), PIECE_FILE), "rb") as file:
        return docs.sparkSession.sparkContext.broadcast((read_ranks(path), file.read()))


def align(docs: DataFrame, tokenizer_dir: str | None = None, text_column: str = "text") -> DataFrame:
    """Add both tokenizers' ids for a space and the text, and the groups that align them.

    New columns, all packed as little-endian unsigned 32-bit integers: ``a_ids`` (byte-level
    BPE), ``b_ids`` (pieces), ``a_sizes`` and ``b_sizes`` (tokens of each group).  They are empty
    for null and empty texts, and for texts that the pieces do not give back byte for byte.
    ``tokenizer_dir`` holds the rank file and the piece model, and defaults to TOKENIZER_DIR.
    """
    shared = shared_aligner(docs, tokenizer_dir)

    def start():
        align_texts = aligner(*shared.value)

        def compute(texts):
            *columns, counts = align_texts(texts)
            return [pa.array([part.astype("<u4").tobytes() for part in np.split(c, np.cumsum(n)[:-1])], pa.binary()) for c, n in zip(columns, counts.T)]

        return compute

    return map_text(docs, text_column, [T.StructField(name, T.BinaryType()) for name in ("a_ids", "b_ids", "a_sizes", "b_sizes")], start)


def group_digests(ours: np.ndarray, theirs: np.ndarray, our_sizes: np.ndarray, their_sizes: np.ndarray, counts: np.ndarray, names: list[str]) -> list[str]:
    """SHA-256 of each text's groups in order, written as ``a1,a2|b1;a3|b2,b3``.

    ``names`` holds each number with the mark behind it, four entries a number: comma, bar,
    semicolon, none.
    """
    group = np.repeat(np.arange(len(our_sizes)), our_sizes), np.repeat(np.arange(len(their_sizes)), their_sizes)
    ends = np.cumsum(our_sizes), np.cumsum(their_sizes)
    marks = np.zeros(len(ours), np.int64), np.zeros(len(theirs), np.int64)
    marks[0][ends[0] - 1], marks[1][ends[1] - 1] = 1, 2
    marks[1][np.cumsum(counts[:, 1])[counts[:, 1] > 0] - 1] = 3
    line = np.empty(len(ours) + len(theirs), np.int64)
    line[np.arange(len(ours)) + (ends[1] - their_sizes)[group[0]]] = 4 * ours + marks[0]
    line[np.arange(len(theirs)) + ends[0][group[1]]] = 4 * theirs + marks[1]
    bounds = np.cumsum([0, *counts[:, :2].sum(1)]).tolist()
    return [hashlib.sha256("".join(map(names.__getitem__, line[a:b].tolist())).encode()).hexdigest() if b > a else "" for a, b in zip(bounds, bounds[1:])]


def linked_pairs(ours: np.ndarray, theirs: np.ndarray, our_sizes: np.ndarray, their_sizes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different pairs that share a group of a text, and how often: ``text, a, b, times``.

    ``text`` is the text of each group; the result is in this order.
    """
    links, firsts = our_sizes * their_sizes, (np.cumsum(our_sizes) - our_sizes, np.cumsum(their_sizes) - their_sizes)
    small = np.flatnonzero(links <= LARGE_GROUP)
    group = np.repeat(small, links[small])
    at = np.arange(len(group)) - np.repeat(np.cumsum(links[small]) - links[small], links[small])
    rows = [(text[group], ours[firsts[0][group] + at // their_sizes[group]], theirs[firsts[1][group] + at % their_sizes[group]], np.ones(len(group), np.int64))]
    for g in np.flatnonzero(links > LARGE_GROUP).tolist():
        (a, m), (b, n) = (np.unique(ids[first[g]:first[g] + size[g]], return_counts=True)
                          for ids, first, size in ((ours, firsts[0], our_sizes), (theirs, firsts[1], their_sizes)))
        rows.append((np.full(len(a) * len(b), text[g]), np.repeat(a, len(b)), np.tile(b, len(a)), (m[:, None] * n).ravel()))
    text, a, b, times = (np.concatenate(column) for column in zip(*rows))
    width = int(max(theirs.max(initial=0), ours.max(initial=0))) + 1
    key = (text * width + a) * width + b
    order = np.argsort(key)
    new = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) > 0])[:len(key)])
    first = order[new]
    return text[first], a[first], b[first], np.add.reduceat(times[order], new) if len(new) else times


def with_links(docs: DataFrame, tokenizer_dir: str | None = None, text_column: str = "text") -> DataFrame:
    """Add sizes, digest and links of each text's alignment.

    New columns: ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (long), ``groups_sha256`` (see
    ``group_digests``; empty without tokens), ``pairs`` (the different linked pairs, as
    ``a << 32 | b``) and ``times`` (how often each occurs).
    """
    shared = shared_aligner(docs, tokenizer_dir)
    fields = [T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    fields += [T.StructField("groups_sha256", T.StringType()), T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.LongType()))]

    def start():
        align_texts = aligner(*shared.value)
        names = [f"{i}{mark}" for i in range(len(shared.value[0])) for mark in (",", "|", ";", "")]

        def compute(texts):
            ours, theirs, our_sizes, their_sizes, counts = align_texts(texts)
            text = np.repeat(np.arange(len(texts)), counts[:, 2])
            n_links = np.zeros(len(texts), np.int64)
            np.add.at(n_links, text, our_sizes * their_sizes)
            own, a, b, times = linked_pairs(ours, theirs, our_sizes, their_sizes, text)
            bounds = pa.array(np.searchsorted(own, np.arange(len(texts) + 1)), pa.int32())
            return [*map(pa.array, (*counts[:, :3].T.copy(), n_links)), pa.array(group_digests(ours, theirs, our_sizes, their_sizes, counts, names), pa.string()),
                    pa.ListArray.from_arrays(bounds, pa.array(a << 32 | b)), pa.ListArray.from_arrays(bounds, pa.array(times))]

        return compute

    return map_text(docs, text_column, fields, start)


def count_pairs(linked: DataFrame) -> DataFrame:
    """``pair, n_documents, best``: in how many documents a pair is linked, and whether no other
    pair with the same first token is in more."""
    counts = linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_documents"))
    partners = Window.partitionBy(F.shiftright("pair", 32))  # at most as many as the other vocabulary has pieces
    return counts.withColumn("best", F.col("n_documents") == F.max("n_documents").over(partners))


def common_limit(counts: DataFrame, most: int) -> int:
    """The least power of two that no more than ``most`` pairs reach in documents."""
    power = F.floor(F.log2("n_documents") + 1e-9).cast("int")
    above, limit = 0, 0
    for row in counts.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():  # at most 64 rows
        above += row["count"]
        if above > most:
            return 2 ** (row["power"] + 1)
        limit = row["power"]
    return 2 ** limit


def score_links(docs: DataFrame, tokenizer_dir: str | None = None, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``docs`` without ``text``, with what ``with_links`` adds (but the pairs) and two sums.

    ``n_best`` counts the links whose pair is in the most documents of all with its first token,
    ties included, and ``count_sum`` adds up the documents of each link's pair.  All documents
    take part in the counts.  Repeated rows and null ids are kept apart.
    """
    linked = with_links(docs, tokenizer_dir).drop("text")
    linked = stage_table(linked.withColumn("__row", F.monotonically_increasing_id()), "token-links")
    counts = stage_table(count_pairs(linked), "token-pairs")
    common = F.col("n_documents") >= common_limit(counts, common_pairs)
    links = linked.select("__row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("__row", F.col("link.pairs").alias("pair"), "link.times")
    known = F.broadcast(counts.where(common))
    found = links.join(known, "pair").unionByName(links.join(known, "pair", "left_anti").join(counts.where(~common), "pair"))
    sums = found.groupBy("__row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                      F.sum(F.col("times") * F.col("n_documents")).alias("count_sum"))
    return (linked.drop("pairs", "times", "n_best", "count_sum").join(sums, "__row", "left").drop("__row")
            .fillna(0, ["n_best", "count_sum"]))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: tokens of both tokenizers, groups, links, and how common its links are."""
    found = score_links(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
