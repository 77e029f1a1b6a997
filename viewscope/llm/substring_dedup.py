"""Passages that repeat across or within documents, found by De Bruijn compaction.

Every window of consecutive words is an edge of a De Bruijn graph of the corpus.  Consecutive
windows that share a minimizer (the smallest hash of a short run of words inside them) form a
piece of a path; equal windows always have the same minimizer, so pieces are dealt to tasks by
it and each task sees all copies of its edges.  There a run of edges that repeats an earlier
run, word for word, is one nonbranching path.  Its ends carry source coordinates: the document
and word where the earlier run starts.  Paths that continue each other in a document and in
their source are then joined into long spans.

A task first compares the windows of its own documents and sends only the earliest of each,
so a passage on a third of all pages arrives once from each task, not once from each page.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewscope.llm.shared import map_text, read_table

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NO_ID = np.iinfo(np.int64).max
# Words that decide which task compares a window; shorter runs make longer pieces.
MINIMIZER_WORDS = 5
# Text handled at once in a task, and per group of pieces: both bound memory.
CHUNK_CHARS, GROUP_BYTES = 4_000_000, 4_000_000
PIECE = ("bucket long, doc_id long, text_hash int, start int, windows array<long>, "
         "n int, source_id long, source_start int")


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive values."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * MULTIPLIER + hashes[i:i + n]
    return (out ^ (out >> np.uint64(31))) * MULTIPLIER


def runs(*breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs; a run ends where any of the arrays is true."""
    size = len(breaks[0]) + 1
    starts = np.flatnonzero(np.concatenate([[True], np.logical_or.reduce(breaks)]))
    return starts, np.diff(np.append(starts, size))


def earlier_copies(windows: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows also start earlier, and where: indexes into the arrays.

    The arrays are ordered by document and position.  Equal places, which only repeated rows
    have, are not earlier than each other.
    """
    order = np.argsort(windows, kind="stable")
    new = np.concatenate([[True], windows[order][1:] != windows[order][:-1]])
    first = np.empty(len(windows), np.int64)
    first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    copies = np.flatnonzero((doc[first] != doc) | (at[first] != at))
    return copies, first[copies]


def paths(doc_id, text_hash, doc, at, copies, source) -> dict[str, np.ndarray]:
    """Runs of copied windows whose sources run alongside."""
    if not len(copies):
        return {}
    starts, lengths = runs(doc[copies][1:] != doc[copies][:-1], np.diff(at[copies]) != 1,
                           doc[source][1:] != doc[source][:-1], np.diff(at[source]) != 1)
    own, other = copies[starts], source[starts]
    return {"doc_id": doc_id[own], "text_hash": text_hash[own], "start": at[own], "n": lengths,
            "source_id": doc_id[other], "source_start": at[other]}


def table(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """A batch with nulls in the columns that are not given; the largest id stands for null."""
    size = len(columns["doc_id"])
    arrays = []
    for field in schema:
        values = columns.get(field.name)
        if values is None:
            arrays.append(pa.nulls(size, field.type))
        elif isinstance(values, pa.Array):
            arrays.append(values)
        else:
            arrays.append(pa.array(values, field.type, mask=values == NO_ID if field.name in ("doc_id", "source_id") else None))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def cut_pieces(ids: np.ndarray, hashes: np.ndarray, texts: list[str], window: int, buckets: int, schema: pa.Schema):
    """Paths that repeat inside ``texts``, then pieces of the windows that come first there."""
    order = np.lexsort((hashes, ids))
    words = [(texts[i] or "").encode().split() for i in order]
    sizes = np.array([len(w) for w in words])
    digest = xxhash.xxh64_intdigest
    codes = np.fromiter((digest(w) for own in words for w in own), np.uint64, sizes.sum())
    if len(codes) < window:
        return
    doc = np.repeat(np.arange(len(order)), sizes)
    at = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = np.flatnonzero(doc[:len(codes) - window + 1] == doc[window - 1:])
    if not len(inside):
        return
    short = min(MINIMIZER_WORDS, window)
    keys = rolling(codes, short)
    least = keys[:len(codes) - window + 1].copy()
    for i in range(1, window - short + 1):
        np.minimum(least, keys[i:i + len(least)], out=least)
    edges, least, doc, at = rolling(codes, window)[inside], least[inside], doc[inside], at[inside]
    # Repeated rows are one document: number documents by id and text.
    named = np.stack([ids[order], hashes[order].astype(np.int64)])
    doc_key = np.concatenate([[0], np.cumsum((named[:, 1:] != named[:, :-1]).any(0))])[doc]
    doc_id, text_hash = ids[order][doc], hashes[order][doc]
    copies, source = earlier_copies(edges, doc_key, at)
    if found := paths(doc_id, text_hash, doc_key, at, copies, source):
        yield table(found | {"bucket": found["doc_id"] % buckets}, schema)
    first = np.ones(len(edges), bool)
    first[copies] = False
    edges, least, doc, at, doc_id, text_hash = (x[first] for x in (edges, least, doc, at, doc_id, text_hash))
    starts, _ = runs(doc[1:] != doc[:-1], np.diff(at) != 1, least[1:] != least[:-1])
    ends = pa.array(np.append(starts, len(edges)), pa.int32())
    yield table({"bucket": (least[starts] % np.uint64(buckets)).astype(np.int64), "doc_id": doc_id[starts], "text_hash": text_hash[starts],
                 "start": at[starts], "windows": pa.ListArray.from_arrays(ends, pa.array(edges.view(np.int64)))}, schema)


def repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Spans of at least ``window`` words that also stand earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id`` (null ids come last), or before in the
    same one.  Returns ``doc_id, text_hash, start, n_words, source_id, source_start``: word
    positions count from 0, and ``text_hash`` tells documents with the same id apart.  Rows
    equal in id and text count as one document.  Every word inside a repeated window is in a
    span; spans may overlap where their sources differ.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("text_hash"), "text")
    buckets = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES) + 1
    schema = pa.schema([("bucket", pa.int64()), ("doc_id", pa.int64()), ("text_hash", pa.int32()), ("start", pa.int32()),
                        ("windows", pa.list_(pa.int64())), ("n", pa.int32()), ("source_id", pa.int64()), ("source_start", pa.int32())])

    def cut(batches):
        for batch in batches:
            sizes = np.cumsum(batch.column("text").fill_null("").to_pandas().str.len().to_numpy(np.int64)) // CHUNK_CHARS
            bounds = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
            for a, b in zip(bounds, bounds[1:]):
                part = batch.slice(a, b - a)
                yield from cut_pieces(part.column("doc_id").fill_null(NO_ID).to_numpy(), part.column("text_hash").to_numpy(),
                                      part.column("text").to_pylist(), window, buckets, schema)

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        local = group["windows"].is_null().to_numpy()
        done, pieces = group.filter(pa.array(local)), group.filter(pa.array(~local))
        batches = done.select(schema.names).to_batches()
        if pieces.num_rows:
            ids, hashes, at = pieces["doc_id"].fill_null(NO_ID).to_numpy(), pieces["text_hash"].to_numpy(), pieces["start"].to_numpy()
            order = np.lexsort((at, hashes, ids))
            lists = pieces["windows"].combine_chunks().take(pa.array(order))
            sizes = lists.value_lengths().to_numpy()
            ids, hashes = np.repeat(ids[order], sizes), np.repeat(hashes[order], sizes)
            at = np.repeat(at[order] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            doc = np.concatenate([[0], np.cumsum((ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1]))])
            copies, source = earlier_copies(lists.flatten().to_numpy(), doc, at)
            if found := paths(ids, hashes, doc, at, copies, source):
                batches.append(table(found, schema))
        return pa.Table.from_batches(batches, schema)

    found = (docs.mapInArrow(cut, PIECE).groupBy("bucket").applyInArrow(compare, PIECE)
             .select("doc_id", "text_hash", "start", "n", "source_id", "source_start"))
    # Join the paths that continue each other, in the document and in the source.
    same = Window.partitionBy("doc_id", "text_hash")
    row = same.orderBy("start", "source_id", "source_start")
    before = F.lag(F.struct(F.col("start") + F.col("n"), "source_id", F.col("source_start") + F.col("n"))).over(row)
    starts = F.coalesce(before != F.struct("start", "source_id", "source_start"), F.lit(True))
    return (found.withColumn("path", starts.cast("int")).withColumn("path", F.sum("path").over(row))
            .groupBy("doc_id", "text_hash", "path")
            .agg(F.min("start").alias("start"), (F.sum("n") + window - 1).cast("int").alias("n_words"),
                 F.min_by("source_id", "start").alias("source_id"), F.min("source_start").alias("source_start"))
            .drop("path"))


def drop_repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` without the words of repeated spans; the first copy of a passage stays.

    Texts become the kept words, joined by single spaces (a null text becomes an empty one).
    Adds ``n_words`` and ``n_removed`` (long).  Texts are compressed for their way to the join,
    where they meet the spans, as they are the largest part of what it moves.
    """
    spans = (repeated_spans(docs, window).groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
             .agg(F.collect_list(F.struct("start", "n_words")).alias("__spans")))

    def pack():
        compress = zstandard.ZstdCompressor().compress
        return lambda texts: [pa.array([compress((t or "").encode()) for t in texts], pa.binary())]

    small = map_text(docs.withColumn("__text_hash", F.hash("text")), "text", [T.StructField("__packed", T.BinaryType())], pack).drop("text")
    joined = small.join(spans, small["doc_id"].cast("long").eqNullSafe(spans["__id"]) & (small["__text_hash"] == spans["__hash"]), "left")
    packed = F.struct("__packed", "__spans").alias("__text")
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]

    def start():
        unpack = zstandard.ZstdDecompressor().decompress

        def compute(rows):
            texts, counts, removed = [], [], []
            for row in rows:
                words = unpack(row["__packed"]).split()
                kept = np.ones(len(words), bool)
                for span in row["__spans"] or []:
                    kept[span["start"]:span["start"] + span["n_words"]] = False
                texts.append(b" ".join([words[i] for i in np.flatnonzero(kept).tolist()]).decode())
                counts.append(len(words))
                removed.append(len(words) - int(kept.sum()))
            return [pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]

        return compute

    cleaned = map_text(joined.select(*others, packed), "__text", [
        T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())], start)
    return cleaned.select(*[c for c in docs.columns if c not in ("n_words", "n_removed")], "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeats, and a digest of the text that is left."""
    kept = drop_repeated_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
