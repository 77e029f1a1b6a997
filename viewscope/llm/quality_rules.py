"""Quality rules as a short-circuit cascade of SQL expressions.

A document is dropped as soon as one rule rejects it.  Rules differ in what they cost and in
how many documents they catch, so both are measured on a sample and the rules run in the order
of rejections per second.  The order changes the time, never the verdict.  All expressions run
in the JVM.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.llm.shared import read_table, stage_table

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(hashes: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more, the first included.

    Takes one hash per word.  Equal windows are neighbours once the windows are sorted.
    """
    def windows(h: Column) -> Column:
        return F.filter(F.transform(h, lambda x, i: F.struct(F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)).alias("window"),
                                                             i.alias("at"))),
                        lambda w: w["at"] < F.size(h) - 2)

    def repeated(s: Column) -> Column:
        return F.filter(s, lambda w, i: F.coalesce(w["window"] == F.get(s, i - 1)["window"], F.lit(False))
                        | F.coalesce(w["window"] == F.get(s, i + 1)["window"], F.lit(False)))

    starts = bind(F.array_sort(bind(hashes, windows)), lambda s: F.array_sort(F.transform(repeated(s), lambda w: w["at"])))
    return F.aggregate(starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
                       lambda a, at: F.struct((at + 3).alias("end"), (a["n"] + at + 3 - F.greatest(a["end"], at)).alias("n")),
                       lambda a: a["n"].cast("long"))


def features(text_column: str = "text") -> dict[str, Column]:
    """What the rules look at, by name; a null text counts as an empty one.

    ``n_words`` and ``word_chars``: words between white space and their characters;
    ``n_symbols``: characters such as ``#`` or ``|``; ``n_lines``: lines with a word;
    ``n_dup_lines``: those equal to an earlier one; ``n_repeat_words``: words in repeated
    three-word windows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACE, "") != "")
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.translate(text, SPACE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": bind(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long"),
        "n_repeat_words": repeated_window_words(F.transform(words, lambda w: F.xxhash64(w))),
    }


# Each rule says from the features whether to reject.  Thresholds follow the published filters
# for web text of Rae et al., "Scaling Language Models" (2021).
RULES: dict[str, Callable[[dict[str, Column]], Column]] = {
    "few_words": lambda f: f["n_words"] < 50,
    "repeated_words": lambda f: f["n_repeat_words"] * 100 > f["n_words"] * 50,
    "symbols": lambda f: f["n_symbols"] * 10 > f["n_words"],
    "repeated_lines": lambda f: f["n_dup_lines"] * 2 > f["n_lines"],
    "word_length": lambda f: ~f["word_chars"].between(f["n_words"] * 2, f["n_words"] * 15),
}


def order_rules(docs: DataFrame, text_column: str = "text", sample_rows: int = 2000) -> list[str]:
    """Names of the rules, most rejections per second first, measured on about ``sample_rows`` documents.

    Each task picks its share of them, so no texts are moved.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = stage_table(docs.select(text_column).sample(share, seed=1), "rule-sample")
    known, gain = features(text_column), {}
    sample.agg(F.count_if(RULES["few_words"](known))).first()  # the first job also pays for start-up
    for name, rejects in RULES.items():
        began = time.monotonic()
        rejected = sample.agg(F.count_if(rejects(known))).first()[0]
        gain[name] = rejected / (time.monotonic() - began)
    return sorted(RULES, key=gain.get, reverse=True)


def passes(order: list[str], known: dict[str, Column]) -> Column:
    """True unless a rule rejects; rules after the first that rejects are not evaluated."""
    verdict = F
    for name in order:
        verdict = verdict.when(RULES[name](known), F.lit(False))
    return verdict.otherwise(True)


def keep_good_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects.  Null and empty texts have too few words."""
    return docs.where(passes(order_rules(docs, text_column), features(text_column)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the features, whether a basic rule fails, and whether it is kept.

    Basic rules: at least 50 words, at most half of them in repeated three-word windows.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    order = order_rules(docs)
    known = features()
    named = {name: F.col(name) for name in known}
    basic = RULES["few_words"](named) | RULES["repeated_words"](named)
    return (docs.select("doc_id", *[column.alias(name) for name, column in known.items()])
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    basic.alias("base_failed"), passes(order, named).alias("kept")))
