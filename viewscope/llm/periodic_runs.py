"""Periodic runs: stretches of a text that repeat the same few words over and over.

Suffixes of a text that begin alike form the intervals of its longest-common-prefix array, and
the intervals form a tree.  Going up that tree, each interval lists where its common words stand,
with the word to the left of each place.  Two places from different branches with different words
to their left are a maximal pair: their common words can be extended on neither side.  Where such
places are near enough for their common words to overlap, they bound a periodic run exactly: it
starts at the first place, ends with the common words of the second, and its period is their
distance.  (Kolpakov and Kucherov, "Finding maximal repetitions in a word in linear time", 1999;
Brodal et al., "Finding maximal pairs with bounded gap", 1999.)

Runs lie within one text, so each task handles its texts alone and nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewscope.llm.shared import map_text
from viewscope.llm.substring_dedup import rolling
from viewscope.llm.words import Words

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def sort_suffixes(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes, and how many names each shares with the one before it.

    Ranks by the first 1, 2, 4, ... names are refined until no two suffixes are equal; suffixes
    that are already alone are left out of later rounds.  The last name must be unique.
    """
    order = np.argsort(names, kind="stable")
    new = np.concatenate([[True], names[order][1:] != names[order][:-1]])
    rank = np.empty(len(names), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(names)), 0))
    levels, width = [rank], 1
    while True:
        places = np.flatnonzero((np.bincount(rank, minlength=len(names)) > 1)[rank[order]])
        if not len(places):
            break
        open_ = order[places]
        key = rank[open_] * len(names) + rank[open_ + width]
        by = np.argsort(key, kind="stable")
        order[places], key = open_[by], key[by]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank = rank.copy()
        rank[order[places]] = places[np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))]
        levels.append(rank)
        width *= 2
    shared = np.zeros(len(names), np.int64)
    for rank in reversed(levels):
        same = rank[order[1:] + shared[1:]] == rank[order[:-1] + shared[1:]]
        shared[1:] += width * same
        width //= 2
    return order, shared


def maximal_pairs(order: list[int], shared: list[int], left: list[int], least: int, repeats: int) -> list[tuple[int, int, int]]:
    """Maximal pairs of near places: ``(place, later place, common words)``.

    Near means that the distance fits ``repeats - 1`` times into the common words, of which there
    must be ``least``.  The places of an interval within that reach of each other are evenly
    spaced, and only the first of them can have another word to its left; so a search ends after
    one look to each side, unless it has found pairs.
    """
    pairs, stack = [], []

    def merge(many: list[int], few: list[int], depth: int) -> list[int]:
        """Both sorted lists as one; notes the pairs between them."""
        if len(many) < len(few):
            many, few = few, many
        reach = depth // (repeats - 1)
        for place in few:
            low = bisect_left(many, place - reach)
            at = bisect_left(many, place, low)
            if low < at and left[many[low]] != left[place]:
                pairs.append((many[low], place, depth))
            if at < len(many) and left[many[at]] != left[place]:
                while at < len(many) and many[at] <= place + reach:
                    pairs.append((place, many[at], depth))
                    at += 1
        if 4 * len(few) < len(many):
            for place in few:
                insort(many, place)
        else:
            many += few
            many.sort()
        return many

    places = []
    for place, depth in zip(order, shared):
        # ``places`` belong to the suffix before this one, with which it shares ``depth`` words.
        while stack and stack[-1][0] > depth:
            above, others = stack.pop()
            places = merge(others, places, above)
        if stack and stack[-1][0] == depth:
            stack[-1][1] = merge(stack[-1][1], places, depth)
        elif depth >= least:
            stack.append([depth, places])
        places = [place]
    while stack:
        above, others = stack.pop()
        places = merge(others, places, above)
    return pairs


def find_runs(codes: np.ndarray, first: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Rows of ``start, length, period`` over all words, in this order; ``first`` bounds the texts."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    least = -(-min_words * (min_repeats - 1) // min_repeats)  # common words of the shortest run
    names = codes * len(first) + text
    # Only texts in which so many words return can hold a run.
    again = pd.Series(rolling(names.astype(np.uint64), least)).duplicated(keep=False).to_numpy()
    chosen = np.unique(text[:len(again)][again])
    if not len(chosen):
        return np.zeros((0, 3), np.int64)
    # Those texts one after another, with a name of its own before each and after the last.
    sizes = first[chosen + 1] - first[chosen]
    heads = np.concatenate([[0], np.cumsum(sizes + 1)])
    inside = np.ones(heads[-1] + 1, bool)
    inside[heads] = False
    word = np.arange(sizes.sum()) + np.repeat(first[chosen] - np.cumsum(sizes) + sizes, sizes)
    joined, place = np.empty(len(inside), np.int64), np.full(len(inside), -1)
    joined[inside], joined[heads], place[inside] = names[word], -1 - np.arange(len(heads)), word
    order, shared = sort_suffixes(joined)
    near = np.flatnonzero((shared >= least) | (np.append(shared[1:], 0) >= least))
    left = np.concatenate([[0], joined[:-1]]).tolist()
    pairs = np.array(maximal_pairs(order[near].tolist(), shared[near].tolist(), left, least, min_repeats), np.int64).reshape(-1, 3)
    start, period = pairs[:, 0], pairs[:, 1] - pairs[:, 0]
    length = period + pairs[:, 2]
    runs = np.stack([place[start], length, period], 1)[(length >= min_words) & (length >= min_repeats * period)]
    # A run also pairs up at multiples of its period; the smallest distance is the period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(1)])[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3, text_column: str = "text") -> DataFrame:
    """``docs`` with each periodic run cut down to its first period.

    A run has a smallest period, is at least ``min_words`` words and ``min_repeats`` (2 or more)
    periods long, and no neighbouring word extends it.  The text becomes the kept words, joined
    by single spaces; a null or blank text becomes an empty one.  Adds ``n_words`` (long, words
    before the cut) and ``runs``, an array of ``start, length, period`` in words counted from 0,
    by start and period.  Columns of ``docs`` with these names are replaced.
    """
    def start():
        def compute(texts):
            words = Words(texts)
            runs = find_runs(words.codes(), words.first, min_words, min_repeats)
            cover = np.zeros(len(words) + 1, np.int64)
            np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
            np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
            bounds = np.searchsorted(runs[:, 0], words.first)
            text = np.repeat(np.arange(len(texts)), np.diff(bounds))
            fields = [pa.array(runs[:, 0] - words.first[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
            found = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            return [pa.array(np.diff(words.first), pa.int64()), found, pa.array(words.joined(np.cumsum(cover[:-1]) == 0), pa.string())]

        return compute

    found = map_text(docs, text_column, [T.StructField("n_words", T.LongType()), T.StructField("runs", RUNS),
                                         T.StructField("__collapsed", T.StringType())], start)
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "runs")]
    return found.select(*[F.col("__collapsed").alias(c) if c == text_column else c for c in kept], "n_words", "runs")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs, the most often repeated one, and digests.

    ``start, length, period`` and ``exponent_milli`` (a thousand times length by period) are those
    of the run with most repeats, the earliest on ties; all null without a run.  ``runs_sha256``
    digests one line ``start,length,period`` for each run, ``collapsed_sha256`` the text without
    the repeats.
    """
    def more_repeats(a, b):
        ours, theirs = a["length"] * b["period"], b["length"] * a["period"]
        return F.when(ours > theirs, -1).when(ours < theirs, 1).when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1)) \
            .otherwise(F.signum(a["period"] - b["period"]).cast("int"))

    best = F.get(F.array_sort("runs", more_repeats), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapse_runs(docs.select("doc_id", "text")).withColumn("best", best)
            .select("doc_id", "n_words", F.size("runs").cast("long").alias("n_runs"), "best.*",
                    F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256")))
