"""Title analysis: words, stop words, noun lemmas, and their roll-up to viewers.

Titles are analysed once per catalogue video and joined to plays afterwards, so the
text work grows with the catalogue, not with the number of plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope.functions.text import word_runs
from viewscope.operators.events import distinct_videos


def title_terms(videos: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``video_id, terms``: lower-case word runs of each distinct video's title minus stop words."""
    words = distinct_videos(videos).select("video_id", F.posexplode_outer(word_runs("title")).alias("pos", "term"))
    stops = stop_words.where("word IS NOT NULL").select(F.col("word").alias("term"), F.lit(True).alias("is_stop")).distinct()
    kept = F.when(F.col("term").isNotNull() & F.col("is_stop").isNull(), F.struct("pos", "term"))
    terms = words.join(stops, "term", "left").groupBy("video_id").agg(F.sort_array(F.collect_list(kept)).alias("t"))
    return terms.select("video_id", F.col("t.term").alias("terms"))


def noun_lemmas(terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``video_id, lemmas``: nouns of each title replaced by their lemma, in order.

    Terms are exploded with their position, joined to the noun forms of the lexicon
    (one row per form) and regrouped in position order; titles without nouns get [].
    """
    nouns = lexicon.where(F.col("pos") == "NOUN").select(F.col("form").alias("term"), "lemma")
    exploded = terms.select("video_id", F.posexplode("terms").alias("pos", "term"))
    matched = exploded.join(nouns, "term", "inner")
    regrouped = matched.groupBy("video_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "lemma"))).alias("_l"))
    out = terms.select("video_id").join(regrouped, "video_id", "left")
    lemmas = F.coalesce(F.transform("_l", lambda e: e["lemma"]), F.array().cast("array<string>"))
    return out.select("video_id", lemmas.alias("lemmas"))


def play_terms(events: DataFrame, lemmas: DataFrame) -> DataFrame:
    """``viewer_uid, event_seq, terms``: each play with its video's lemmas ([] if none)."""
    joined = events.select("viewer_uid", "event_seq", "video_id").join(lemmas, "video_id", "left")
    return joined.select("viewer_uid", "event_seq",
                         F.coalesce("lemmas", F.array().cast("array<string>")).alias("terms"))


def viewer_terms(play_term_rows: DataFrame) -> DataFrame:
    """``viewer_uid, terms``: the concatenation of a viewer's play lemmas by ``event_seq``.

    Plays without lemmas are dropped before the collect, but every viewer keeps a row.
    """
    nonempty = F.when(F.size("terms") > 0, F.struct("event_seq", "terms"))
    grouped = play_term_rows.groupBy("viewer_uid").agg(F.collect_list(nonempty).alias("_p"))
    ordered = F.sort_array("_p")
    return grouped.select("viewer_uid", F.flatten(F.transform(ordered, lambda e: e["terms"])).alias("terms"))
