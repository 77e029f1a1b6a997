"""Boilerplate lines by their frequency within a site.

A line that stands on a large part of a site's pages, such as a menu entry or a notice, is
boilerplate there, however rare it is elsewhere.  Copies and near copies of a page count as one
page, or the text of an article that a site holds often would pass as boilerplate.  Pages that
share long menus look like copies too; so pages are told apart by their own lines, those that
are not frequent on the site, and only pages without any are compared as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.llm.shared import connected_components, read_table, stage_table
from viewscope.llm.simhash import add_fingerprints, link_fingerprints

# A line that begins or ends with the same words as a frequent one is a changed copy of it.
EDGE_WORDS = 3


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def lines_of(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\r")) != "")


def edges(line: Column) -> Column:
    """Hashes of the first and last words of a line; those of short lines equal no others."""
    words = F.split(F.btrim(line, F.lit(" \t\r")), r"\s+")
    enough = F.size(words) >= 2 * EDGE_WORDS
    return F.when(enough, F.array(F.xxhash64(F.lit("first"), F.array_join(F.slice(words, 1, EDGE_WORDS), " ")),
                                  F.xxhash64(F.lit("last"), F.array_join(F.slice(words, -EDGE_WORDS, EDGE_WORDS), " "))))


def frequent(counts: DataFrame, totals: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """Of ``site, line, n`` those lines on ``min_pages`` pages and more than ``max_ratio`` of the site's ``n_pages``."""
    return counts.where(F.col("n") >= min_pages).join(totals, "site").where(F.col("n") > F.col("n_pages") * max_ratio)


def distinct_pages(docs: DataFrame, site: str, text_column: str, max_ratio: float, min_pages: int) -> DataFrame:
    """``site, page, lines``: for each row, what tells its page from others and its line hashes.

    Near copies are what near-duplicate removal with its usual settings finds: among the pages
    that hold frequent lines, by their own lines, or as a whole if they have none.  Large groups
    of copies make their lines frequent, so all other pages are known by their text.
    """
    pages = docs.where(F.col(site).isNotNull()).select(F.col(site).alias("site"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    totals = pages.groupBy("site").agg(F.count("*").alias("n_pages"))
    counts = (pages.select("site", F.explode(F.array_distinct(lines_of(F.col("text")))).alias("line"))
              .groupBy("site", line_hash(F.col("line")).alias("hash")).agg(F.count("*").alias("n"), F.first(edges(F.col("line"))).alias("edges")))
    common = (frequent(counts, totals, max_ratio, min_pages).groupBy("site")
              .agg(F.collect_set("hash").alias("common"), F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges")))
    lists = stage_table(common, "frequent-lines")

    changed = lambda line: F.coalesce(F.arrays_overlap(edges(line), F.col("edges")), F.lit(False))
    own = F.filter(lines_of(F.col("text")), lambda line: ~F.array_contains("common", line_hash(line)) & ~changed(line))
    hashes = F.array_distinct(F.transform(lines_of(F.col("text")), line_hash))
    read = pages.join(lists, "site", "left").withColumn("lines", hashes)
    shared = F.coalesce(F.arrays_overlap("lines", "common"), F.lit(False))
    read = read.select("site", "lines", F.xxhash64("text").alias("page"), F.when(shared, F.struct(F.array_join(own, "\n").alias("own"), "text")).alias("held"))
    read = stage_table(read.withColumn("text", F.when(F.col("held.own") != "", F.col("held.own")).otherwise(F.col("held.text"))).drop("held"), "page-lines")

    compared = stage_table(add_fingerprints(read.where("text IS NOT NULL").select("site", "lines", "text"), 4).select("site", "simhash", "lines"), "page-prints")
    groups = connected_components(link_fingerprints(compared.select("simhash").distinct(), 4), "a", "b")
    return (compared.join(groups, compared["simhash"] == groups["node"], "left").select("site", F.coalesce("component", "simhash").alias("page"), "lines")
            .union(read.where("text IS NULL").select("site", "page", "lines")))


def boilerplate_lines(docs: DataFrame, site: str, max_ratio: float, min_pages: int, text_column: str = "text") -> DataFrame:
    """``site, lines``: hashes of the lines on more than ``max_ratio`` of the site's pages.

    A page counts once for each different line, and copies of a page count as one.  The list of
    a site is short by construction: its pages hold, on average, at least ``max_ratio`` of the
    listed lines each.
    """
    pages = distinct_pages(docs, site, text_column, max_ratio, min_pages)
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("n_pages"))
    counts = pages.select("site", "page", F.explode("lines").alias("line")).distinct().groupBy("site", "line").agg(F.count("*").alias("n"))
    return frequent(counts, totals, max_ratio, min_pages).groupBy("site").agg(F.collect_set("line").alias("lines"))


def drop_boilerplate(docs: DataFrame, site: str = "source", max_ratio: float = 0.05, min_pages: int = 5,
                     text_column: str = "text") -> DataFrame:
    """``docs`` without the boilerplate lines of each site, and ``n_removed_lines`` (long).

    Lines are compared without blanks at their ends; blank lines stay.  A line must also stand
    on ``min_pages`` pages, so small sites lose nothing.  Documents without a site keep all
    their lines, and a null text stays null.  The short lists are stored first: Spark then
    knows their size, broadcasts them only below its threshold, and can otherwise split the
    documents of a large site between tasks.
    """
    lists = stage_table(boilerplate_lines(docs, site, max_ratio, min_pages, text_column), "boilerplate-lines")
    lists = lists.select(F.col("site").alias("__site"), F.col("lines").alias("__lines"))
    text = F.col(text_column)
    kept = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("__lines", line_hash(x)))
    return (docs.join(lists, docs[site] == lists["__site"], "left")
            .withColumn("__kept", F.when(F.col("__lines").isNotNull(), kept))
            .withColumn("n_removed_lines", F.coalesce(F.size(F.split(text, "\n")) - F.when(F.col("__kept").isNotNull(), F.size("__kept")), F.lit(0)).cast("long"))
            .withColumn(text_column, F.when(F.col("n_removed_lines") > 0, F.array_join("__kept", "\n")).otherwise(text))
            .drop("__site", "__lines", "__kept"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that are boilerplate on its source."""
    return drop_boilerplate(read_table(spark, data_dir, "documents")).select("doc_id", "source", "text", "n_removed_lines")
