"""The corpus pipeline on small tables; texts are random words made up for the test."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from viewscope.llm.byte_bpe import read_ranks, rank_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_tokens string, page int"


def write_tables(spark, folder, docs, items):
    rows = [(i, text, "en", source, len(text) if text else None, "x", 1) for i, text, source in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    pick = random.Random(6)
    prose = lambda n: " ".join("".join(pick.choices("aeioulnrst", k=pick.randint(3, 9))) for _ in range(n))
    menu, question, own = "\n".join(prose(8) for _ in range(60)), prose(20), [prose(90) for _ in range(40)]
    docs = [(i, f"{menu}\n{text}", "shop") for i, text in enumerate(own)]  # long menus, different pages
    docs += [(100, own[3], "blog"), (101, None, "blog"), (102, "", None), (103, "too short", "blog"), (104, f"{prose(60)} {question}", None)]
    docs += [(105, texts := prose(80), "blog"), (106, texts, None), (105, texts, "blog"), (107, prose(70), None)]
    write_tables(spark, tmp_path / "some", docs, [("q", question), (None, None)])
    tokens = read_ranks(rank_path(None))
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path / "some")).collect()}
    # The menus go and the pages stay; of copies the first stays; short, empty and test texts go.
    assert set(found) == {*range(40), 105, 107}
    for i, text in [*enumerate(own), (105, texts)]:
        assert found[i]["text"] == text and found[i]["n_chars"] == len(text)
        assert b"".join(tokens[t] for t in np.frombuffer(found[i]["token_ids"], "<u4")).decode() == text


def test_empty_table(spark, tmp_path):
    write_tables(spark, tmp_path / "none", [], [])
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
