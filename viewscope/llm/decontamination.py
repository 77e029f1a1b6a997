"""Benchmark passages inside training documents.

Test questions and answers are cut into windows of consecutive words, and one Aho-Corasick
automaton over all windows reads each normalised document once.  Its letters are whole words: each
word of the benchmark has a character of its own, so it has few states and matches count in words.
They are mapped back to character offsets of the original text.  Normalising lower-cases A-Z and
keeps runs of digits, letters and non-ASCII characters as words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewscope.llm.shared import map_text, read_table, stage_table

# Byte for byte: A-Z in lower case, ASCII that is no letter or digit as a space.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
HIT = T.StructType([T.StructField("first_word", T.IntegerType()), T.StructField("n_words", T.IntegerType()),
                    T.StructField("item_id", T.StringType()), T.StructField("first_char", T.IntegerType()),
                    T.StructField("end_char", T.IntegerType())])


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


def letters(items: list[tuple[str | None, str | None]]) -> dict[bytes, str]:
    """One character for each word of the items, the commonest first; NUL stands for all other words."""
    counts = Counter(word for _, text in items for word in normal_words(text))
    return {word: chr(i if i < 0xD800 else i + 0x800) for i, (word, _) in enumerate(counts.most_common(), 1)}  # no surrogates


def windows(items: list[tuple[str | None, str | None]], size: int, letter: dict[bytes, str]) -> dict[str, list]:
    """Each window, a character for each word, with the items that hold it.

    An item shorter than ``size`` words is one window; one without words has none.
    """
    found = defaultdict(set)
    for item, text in items:
        line = "".join([letter[word] for word in normal_words(text)])
        for i in range(max(1, len(line) - size + 1) if line else 0):
            found[line[i:i + size]].add(item)
    return {window: [len(window), list(held)] for window, held in found.items()}


def build_automaton(searched: dict[str, list]) -> ahocorasick.Automaton:
    """An automaton over windows of letters.

    A state tries the letters that lead on in the order in which they were added.  So unknown words
    come first, by a window that no text has, then the windows by how common their first word is.
    """
    automaton = ahocorasick.Automaton()
    automaton.add_word("\0\U0010ffff", [0, []])
    for line in sorted(searched):
        automaton.add_word(line, searched[line])
    automaton.make_automaton()
    return automaton


def scan(line: str, automaton) -> dict[str | None, list[list[int]]]:
    """Per item, the runs [first word, end word) of a text in letters that its windows cover."""
    runs = defaultdict(list)
    for last, (n, items) in sorted(automaton.iter(line), key=lambda hit: hit[0] - hit[1][0]):
        for item in items:
            own = runs[item]
            if own and last + 1 - n <= own[-1][1]:
                own[-1][1] = max(own[-1][1], last + 1)
            else:
                own.append([last + 1 - n, last + 1])
    return runs


def find_passages(docs: DataFrame, items: DataFrame, window: int = 13, text_column: str = "text",
                  automaton_bytes: int = 2_000_000) -> DataFrame:
    """Add ``n_words`` (long) and ``hits``: where benchmark windows occur in each text.

    ``items`` has ``item_id`` and ``text``.  A hit covers touching or overlapping windows of one
    item: its first word and number of words, the item, and its character offsets in the
    original text.  One automaton holds up to about ``automaton_bytes`` of item text, each of
    which takes some 130 bytes of memory in a task; a larger benchmark is dealt to several, which
    read the documents one after another, so every window is searched whatever its size.  Null texts have no words and no hits; an item
    whose id is null is searched and reported with a null id.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // automaton_bytes) + 1
    fields = [T.StructField("n_words", T.LongType()), T.StructField("hits", T.ArrayType(HIT))]
    found = None
    for part in range(parts):
        held = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) if parts > 1 else items
        texts = [tuple(r) for r in held.collect()]
        letter = letters(texts)
        patterns = spark.sparkContext.broadcast((letter, windows(texts, window, letter)))

        def start(patterns=patterns):
            letter, searched = patterns.value
            automaton = build_automaton(searched)

            def compute(texts):
                counts, hits = [], []
                for text in texts:
                    words = normal_words(text)
                    counts.append(len(words))
                    runs = scan("".join(map(letter.get, words, repeat("\0"))), automaton) if words and searched else {}
                    at = [m.span() for m in WORD.finditer(text)] if runs else []
                    hits.append([{"first_word": a, "n_words": b - a, "item_id": item, "first_char": at[a][0], "end_char": at[b - 1][1]}
                                 for item, own in runs.items() for a, b in own])
                return [pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.struct([
                    ("first_word", pa.int32()), ("n_words", pa.int32()), ("item_id", pa.string()),
                    ("first_char", pa.int32()), ("end_char", pa.int32())])))]

            return compute

        if found is None:
            found = map_text(docs, text_column, fields, start)
        else:
            earlier = stage_table(found.withColumnRenamed("hits", "earlier_hits"), "benchmark-hits")
            found = (map_text(earlier, text_column, fields, start)
                     .withColumn("hits", F.concat("earlier_hits", "hits")).drop("earlier_hits"))
    return found


def judge(found: DataFrame, one_in: int = 20) -> DataFrame:
    """Add ``n_hit`` (words under any hit), ``items`` (ids, sorted) and ``contaminated``.

    A document is contaminated if at least one word in ``one_in`` is hit.
    """
    first, end = (lambda hit: hit["first_word"]), (lambda hit: hit["first_word"] + hit["n_words"])
    covered = F.aggregate(
        F.array_sort("hits"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, hit: F.struct(F.greatest(a["end"], end(hit)).alias("end"),
                                (a["n"] + F.greatest(F.lit(0), end(hit) - F.greatest(a["end"], first(hit)))).alias("n")),
        lambda a: a["n"].cast("long"))
    return (found.withColumn("n_hit", covered)
            .withColumn("items", F.array_sort(F.array_distinct(F.filter(F.col("hits.item_id"), lambda i: i.isNotNull()))))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, the words inside benchmark passages, and which items they are from."""
    found = find_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                          read_table(spark, data_dir, "benchmark"))
    return judge(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
