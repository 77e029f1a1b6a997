"""Packed windows hold every token once; token ids are random numbers made up for the test."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewscope.llm.packing import near_equal_windows, pack, packed_documents

SCHEMA = "doc_id long, token_ids binary, Offset string, source string"


def test_windows_are_nearly_equal():
    sizes = np.random.default_rng(1).integers(1, 500, 900)
    held = near_equal_windows(sizes, 60)
    assert sorted(np.concatenate(held).tolist()) == list(range(900))
    sums = [sizes[own].sum() for own in held]
    assert max(sums) - min(sums) <= 5
    assert sorted(map(len, near_equal_windows(np.array([3, 2]), 4))) == [0, 0, 1, 1]
    assert sorted(np.array([8, 7, 6, 5, 4])[own].sum() for own in near_equal_windows(np.array([8, 7, 6, 5, 4]), 2)) == [14, 16]


@pytest.mark.parametrize("longest", [6, 700, 9000])
def test_every_token_lies_in_one_window(spark, longest):
    pick = np.random.default_rng(longest)
    ids = [pick.integers(0, 50_000, pick.integers(0, longest)).astype("<u4").tobytes() for _ in range(1500)]
    rows = [(i, value, "x", "s") for i, value in enumerate(ids)] + [(2000, None, None, None), (2001, b"", "x", None), (None, ids[3], None, None)]
    found = pack(spark.createDataFrame(rows, SCHEMA).repartition(2)).collect()
    documents, windows = defaultdict(list), defaultdict(list)
    for r in found:
        assert r["length"] > 0 and len(r["token_ids"]) == 4 * r["length"]
        documents[r["doc_id"]].append((r["start"], r["token_ids"], r["doc_tokens"]))
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, value, *_ in rows:
        pieces = sorted(documents[doc_id])
        assert b"".join(p[1] for p in pieces) == (value or b"") + bytes(4)
        assert [p[0] for p in pieces] == [sum(len(q[1]) // 4 for q in pieces[:i]) for i in range(len(pieces))]
        assert {p[2] for p in pieces} == {len(value or b"") // 4 + 1}
    total = sum(length for own in windows.values() for _, length in own)
    for own in windows.values():
        own.sort()
        assert [o for o, _ in own] == [sum(length for _, length in own[:i]) for i in range(len(own))]
        assert sum(length for _, length in own) <= 1024
    groups = 2 * (1 + total // (256 * 1024))
    assert len(windows) * 1024 - total < groups * 1024


def test_documents_of_a_table(spark, tmp_path):
    docs = [(1, "one two " * 900), (2, None), (3, ""), (4, "three")]
    spark.createDataFrame(docs, "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    found = packed_documents(spark, str(tmp_path))
    assert found.where("doc_id = 2").select("start", "length", "ids_crc32", "doc_tokens").collect() == [(0, 1, zlib.crc32(bytes(4)), 1)]
    assert found.agg(F.countDistinct("sequence_id")).first()[0] == 2
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert packed_documents(spark, f"{tmp_path}/none").count() == 0
