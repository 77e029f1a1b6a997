"""Periodic runs against a scan of every period; the texts are random words made up for the test."""

from __future__ import annotations

import hashlib
import random

from viewscope.llm.periodic_runs import collapse_runs, run_report

SCHEMA = "doc_id long, text string, runs int, N_Words string"


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs, by following each possible period through the text."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(24, 3 * period) and at > start:
                found.setdefault((start, at + period - start), period)
            at += 1
    return sorted(((*place, period) for place, period in found.items()), key=lambda r: (r[0], r[2]))


def rows() -> list[tuple]:
    pick = random.Random(2)
    texts = [None, "", " \n\t", "one", "same " * 5000, "a b " * 12, "a b " * 11 + "a", "déjà vu  " * 40]
    for _ in range(150):
        words = []
        for _ in range(pick.randrange(6)):
            base = pick.choices("ab" if pick.random() < 0.5 else "abcdefgh", k=pick.randint(1, 15))
            words += (base * 12)[:pick.randint(1, 120)]
        texts.append(pick.choice([" ", "\n"]).join(words))
    return [(i, text, 7, "x") for i, text in enumerate(texts)] + [(5, texts[5], 7, "x"), (None, texts[4], None, None)]


def test_runs_and_collapsed_texts(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    found = collapse_runs(docs).collect()
    assert len(found) == len(rows()) and any(len(r["runs"]) > 1 for r in found)
    texts = {r[0]: r[1] for r in rows()}
    for r in found:
        words = (texts[r["doc_id"]] or "").split()
        expected = runs_of(words)
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert [tuple(run) for run in r["runs"]] == expected and r["n_words"] == len(words)
        assert r["text"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_report_names_the_run_with_most_repeats(spark):
    for r in run_report(spark.createDataFrame(rows(), SCHEMA)).collect():
        words = (dict((i, t) for i, t, *_ in rows())[r["doc_id"]] or "").split()
        runs = runs_of(words)
        best = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None,) * 3)
        assert (r["n_runs"], r["start"], r["length"], r["period"]) == (len(runs), *best)
        assert r["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert r["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()


def test_empty_table(spark):
    assert run_report(spark.createDataFrame([], SCHEMA)).count() == 0
