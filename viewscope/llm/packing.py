"""Packing of token sequences: documents share training windows of equal length.

The multiway differencing of Karmarkar and Karp deals documents to windows.  At first each
document is a partial partition of its own: one window holds it, the others are empty.  The two
partitions with the largest imbalance are merged again and again, the fullest window of one with
the emptiest of the other, so imbalances cancel out.  In the end all windows are nearly equal.
There is one window more whenever the tokens exceed the capacity of those there are; what a few
windows then have too much is cut off and fills the rest.  So the documents of a group leave less
than one window of padding, and most stay whole.

Each task packs the documents that it reads, in groups of bounded size; nothing is shuffled.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewscope.llm.shared import read_table
from viewscope.llm.token_ids import add_token_ids

WINDOW_TOKENS, END_ID = 1024, 0
# Windows that a group fills: more of them leave a smaller share of padding.
GROUP_WINDOWS = 256
# Documents that start within so many tokens of each other are dealt together.
BUNDLE_TOKENS = 64


def near_equal_windows(sizes: np.ndarray, windows: int) -> list[np.ndarray]:
    """The numbers of the items that each window holds, by multiway differencing."""
    following = np.full(len(sizes), -1)  # the next item in the same window

    def alone(item: int) -> tuple:
        """Sums of the windows in ascending order, and their first and last items (-1 for none)."""
        sums, first = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[-1], first[-1] = sizes[item], item
        return sums, first, first.copy()

    # Partitions by falling imbalance; None stands for an item on its own, made when it is needed.
    heap = [(-int(size), item, None) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, item, ours = heapq.heappop(heap)
        _, other, theirs = heapq.heappop(heap)
        sums, first, last = ours or alone(item)
        more, start, end = (a[::-1] for a in theirs or alone(other))
        both = (last >= 0) & (start >= 0)
        following[last[both]] = start[both]
        sums, first, last = sums + more, np.where(first >= 0, first, start), np.where(end >= 0, end, last)
        order = np.argsort(sums, kind="stable")
        merged = sums[order], first[order], last[order]
        heapq.heappush(heap, (int(merged[0][0] - merged[0][-1]), item, merged))
    _, item, whole = heap[0]
    held = []
    for item in (whole or alone(item))[1].tolist():
        own = []
        while item >= 0:
            own.append(item)
            item = int(following[item])
        held.append(np.array(own, np.int64))
    return held


def cut(item: np.ndarray, start: np.ndarray, length: np.ndarray, bounds: np.ndarray) -> tuple:
    """Segments laid end to end and cut at ``bounds``: their items, starts, lengths and places."""
    ends = np.cumsum(length)
    at = np.unique(np.concatenate([[0], ends, bounds[bounds < ends[-1]]]))
    own = np.searchsorted(ends, at[:-1], "right")
    return item[own], start[own] + at[:-1] - (ends - length)[own], np.diff(at), at[:-1]


def pack_group(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Pieces of documents with ``sizes`` tokens: document, start, length, window and offset.

    Documents longer than a window first fill windows of their own; their rests are dealt.
    """
    whole = sizes // capacity
    document = np.repeat(np.arange(len(sizes)), whole)
    full = np.arange(len(document))
    start = (full - np.repeat(np.cumsum(whole) - whole, whole)) * capacity
    pieces = [(document, start, np.full(len(full), capacity), full, np.zeros(len(full), np.int64))]
    rest = np.flatnonzero(sizes % capacity)
    if len(rest):
        length, start = (sizes % capacity)[rest], (whole * capacity)[rest]
        bundle = np.unique((np.cumsum(length) - length) // BUNDLE_TOKENS, return_inverse=True)[1]
        heads = np.searchsorted(bundle, np.arange(bundle[-1] + 2))
        held = near_equal_windows(np.bincount(bundle, length).astype(np.int64), -(-int(length.sum()) // capacity))
        order = np.concatenate([np.arange(heads[b], heads[b + 1]) for own in held for b in own])
        filled = np.array([sum(int(length[heads[b]:heads[b + 1]].sum()) for b in own) for own in held])
        begin = np.cumsum(filled) - filled
        item, start, length, at = cut(rest[order], start[order], length[order], np.concatenate([begin, begin + capacity]))
        window = np.searchsorted(begin + filled, at, "right")
        offset = at - begin[window]
        over = offset >= capacity
        pieces.append(tuple(a[~over] for a in (item, start, length, window + len(full), offset)))
        if over.any():
            room = np.maximum(capacity - filled, 0)
            item, start, length, at = cut(item[over], start[over], length[over], np.cumsum(room))
            window = np.searchsorted(np.cumsum(room), at, "right")
            pieces.append((item, start, length, window + len(full), filled[window] + at - (np.cumsum(room) - room)[window]))
    return tuple(np.concatenate(columns) for columns in zip(*pieces))


def pack(docs: DataFrame, capacity: int = WINDOW_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Deal documents with packed ``token_ids`` to windows of at most ``capacity`` tokens.

    ``end_id`` is added to every document, so one without tokens (or with null ids) still has its
    end.  Returns one row for each piece: the other columns of ``docs``, and ``start`` (the
    document's tokens before it), ``length``, ``token_ids`` (its own), ``doc_tokens`` (with the
    end), ``sequence_id`` and ``offset`` (its place in that window); they replace columns of
    these names.  Windows are numbered by task, so write the result before reading it twice where
    the order of ``docs`` may change.
    """
    added = [T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    names = {f.name for f in added}
    kept = docs.select(*[c for c in docs.columns if c.lower() not in names and c != "token_ids"], "token_ids")
    schema = T.StructType(kept.schema.fields + added)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        sequence = TaskContext.get().partitionId() << 33
        waiting, tokens = [], 0

        def packed():
            nonlocal sequence
            rows = pa.Table.from_batches(waiting).combine_chunks()
            ids = [(value or b"") + end for value in rows.column("token_ids").to_pylist()]
            sizes = np.array([len(value) // 4 for value in ids])
            item, start, length, window, offset = pack_group(sizes, capacity)
            own = [ids[i][4 * a:4 * (a + n)] for i, a, n in zip(item.tolist(), start.tolist(), length.tolist())]
            columns = rows.drop_columns("token_ids").take(pa.array(item)).columns
            numbers = [start, length, sizes[item], window + sequence, offset]
            sequence += int(window.max()) + 1
            return pa.Table.from_arrays([*columns, pa.array(own, pa.binary()), *map(pa.array, numbers)], names=schema.names).to_batches()

        for batch in batches:
            sizes = np.cumsum(batch.column("token_ids").fill_null(b"").to_pandas().str.len().to_numpy(np.int64) // 4 + 1) + tokens
            group = sizes // (GROUP_WINDOWS * capacity)
            bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
            for a, b in zip(bounds, bounds[1:]):
                waiting.append(batch.slice(a, b - a))
                if b < batch.num_rows:
                    yield from packed()
                    waiting.clear()
            tokens = int(sizes[-1]) % (GROUP_WINDOWS * capacity) if len(sizes) else tokens
        if sum(part.num_rows for part in waiting):
            yield from packed()

    return kept.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training windows, with a checksum of their token ids."""
    coded = add_token_ids(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return pack(coded.drop("text")).select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
