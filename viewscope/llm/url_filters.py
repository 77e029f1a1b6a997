"""Address filters whose block decisions follow redirects and canonical links.

Rules name hosts and paths.  A page that no rule fits may still be an alias of a blocked one:
addresses joined by redirects or canonical links form a connected component, and a block on
any of them holds for all, unless a rule explicitly allows one of them.  Everything is SQL
expressions and joins.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.llm.shared import connected_components, read_table, stage_table


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """From the first ``://`` to the path, query, fragment or end; empty without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host to the query, fragment or end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """The part of an address that a server sees: lower-case host, no fragment; null without ``://``."""
    return F.when(F.contains(url, F.lit("://")),
                  F.concat(F.regexp_extract(url, r"(?s)^(.*?)://", 1), F.lit("://"), host_of(url),
                           F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Name and verdict of the longest rule that fits, or null."""
    found = F
    for rule in sorted(rules, key=lambda r: len(r.name), reverse=True):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = found.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")))
    return found.otherwise(None)


def declared_aliases(pages: DataFrame) -> DataFrame:
    """``source, target``: the canonical link and the refresh redirect that each page declares.

    Targets are absolute, start with ``//`` and a host, or with ``/``; others are ignored.
    """
    link = F.regexp_extract("html", r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract("html", r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    targets = F.array(F.regexp_extract(link, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
                      F.regexp_extract(refresh, r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))
    target = F.when(F.col("target").startswith("//"), F.concat(F.regexp_extract("url", r"^(.*?:)//", 1), "target")).when(
        F.col("target").startswith("/"), F.concat(F.regexp_extract("url", r"^.*?://[^/?#]*", 0), "target")).otherwise(F.col("target"))
    return (pages.select("url", F.explode(F.array_remove(targets, "")).alias("target"))
            .select(F.col("url").alias("source"), target.alias("target")))


def judge_pages(pages: DataFrame, redirects: DataFrame | None = None, rules: list[Rule] = RULES) -> DataFrame:
    """``page_id, url, host, path, rule, verdict`` for every row of ``pages``.

    ``redirects`` (``source, target``) adds redirects known from crawling to the links that the
    pages declare in their ``html``.  The longest fitting rule decides; without one, a page is
    blocked if an alias is blocked by a rule and no alias is allowed by one, else allowed.
    Pages without an address have no aliases and are allowed.
    """
    links = declared_aliases(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    links = links.select(address(F.col("source")).alias("source"), address(F.col("target")).alias("target"))
    aliases = connected_components(links, "source", "target")
    decision = fitting_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"]
    groups = (aliases.withColumn("verdict", decision).groupBy("component")
              .agg((F.count_if(F.col("verdict") == "block") > 0).alias("blocked"), (F.count_if(F.col("verdict") == "allow") > 0).alias("allowed"))
              .where("blocked AND NOT allowed"))
    blocked = stage_table(aliases.join(groups, "component", "left_semi").select(F.col("node").alias("alias")), "blocked-aliases")
    url = F.col("url")
    judged = (pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
              .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)))
    joined = judged.join(blocked, address(judged["url"]) == blocked["alias"], "left")
    return joined.select("page_id", "url", "host", "path", F.col("fit.name").alias("rule"),
                         F.coalesce("fit.verdict", F.when(F.col("alias").isNotNull(), "block"), F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page."""
    return judge_pages(read_table(spark, data_dir, "pages"))
