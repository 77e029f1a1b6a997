"""Operators on documents against plain Python over small tables that the tests build.

The texts are random words made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from viewscope.llm import (byte_bpe, decontamination, line_dedup, pitman_yor, quality_rules, simhash, substring_dedup,
                           token_rollups)

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "n_words string, hits int, simhash string, token_ids int, start int, window int, site string, bucket string")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows() -> list[tuple]:
    """Documents with copies, near copies, shared passages, nulls, blanks, odd characters and one long text."""
    pick = random.Random(7)
    vocabulary = ["the", "of", "and", *("".join(pick.choices("aeioulnrst", k=pick.randint(2, 7))) for _ in range(900))]
    prose = lambda n: " ".join(pick.choice(vocabulary) + pick.choice(["", "", "", ".", "\n"]) for _ in range(n))
    shared, texts = prose(45), [prose(pick.randint(20, 300)) for _ in range(50)]
    texts += [texts[0], texts[1] + " end", texts[2].upper(), prose(40) + " " + shared + " " + prose(30), shared, prose(9) + " " + shared,
              shared + "\n" + shared, prose(12_000), None, None, "", " \n\t", "a", "a b c", "naïve   été\x85 日本語 🙂🙂 x́ ## $$ |", "same " * 80]
    made = [(i, t, "en", f"site{i % 3}", len(t) if t is not None else None) for i, t in enumerate(texts)]
    made += [made[5], made[5], (None, texts[6], None, None, None), (None, texts[6], None, None, None), (None, None, None, None, None)]
    pick.shuffle(made)
    return [row + ("x", 1, "y", 2, 3, 4, "z", "b") for row in made]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def found(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_encoding_matches_the_rank_files_own_library_and_decodes_back(documents, empty):
    ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(byte_bpe.rank_path(None)))}
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = {i: t for t, i in ranks.items()}
    coded = byte_bpe.decode(byte_bpe.encode(documents))
    for row in coded.collect():
        text = row["text"] or ""
        ids = np.frombuffer(row["token_ids"], "<u4").tolist()
        assert ids == expected.encode_ordinary(text) and row["n_tokens"] == len(ids) and row["decoded"] == text
        at = 0
        for i, start in zip(ids, np.frombuffer(row["token_starts"], "<u4").tolist()):
            assert start == len(text.encode()[:at].decode("utf-8", "ignore"))
            at += len(tokens[i])
    assert byte_bpe.encode(empty).count() == 0


def test_decoding_marks_a_character_that_is_cut_off(spark):
    ids = np.array([byte_bpe.read_ranks(byte_bpe.rank_path(None)).index(b"\xf0\x9f")], "<u4").tobytes()
    assert byte_bpe.decode(spark.createDataFrame([(ids,), (None,)], "token_ids binary")).select("decoded").collect() == [("�",), ("",)]


@pytest.mark.parametrize("automaton_bytes", [8_000_000, 300])
def test_benchmark_passages(spark, documents, empty, automaton_bytes):
    normal = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    texts = [r["text"] for r in documents.where("doc_id IN (3, 8, 11)").collect()]
    items = [(1, texts[0]), (2, " ".join(texts[1].split()[4:20]).upper()), (3, "a, B"), (4, None), (5, "..."), (2, texts[2][:90]), (None, texts[2])]
    windows = defaultdict(set)
    for item, text in items:
        own = normal(text)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[i:i + 13])].add(item)
    judged = decontamination.judge(decontamination.find_passages(documents, spark.createDataFrame(items, "item_id long, text string"), automaton_bytes=automaton_bytes))
    for row in judged.collect():
        own, hit, which = normal(row["text"]), set(), set()
        for window, held in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    which |= {str(h) for h in held if h is not None}
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(own), len(hit), sorted(which))
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(own))
        for h in row["hits"]:
            assert normal(row["text"][h["first_char"]:h["end_char"]]) == own[h["first_word"]:h["first_word"] + h["n_words"]]
    assert decontamination.judge(decontamination.find_passages(empty, spark.createDataFrame([], "item_id long, text string"))).count() == 0


def test_near_duplicate_groups_match_all_pairs(documents, empty):
    groups = simhash.group_documents(documents).collect()
    prints = np.array([r["simhash"] for r in groups]).view(np.uint64)
    group = np.arange(len(prints))
    for _ in prints:
        for i, value in enumerate(prints):
            near = np.bitwise_count(prints ^ value) <= 4
            group[near] = group[near].min()
    ids = defaultdict(list)
    for g, r in zip(group, groups):
        ids[g].append(r["doc_id"])
    for g, r in zip(group, groups):
        assert r["component_id"] == min((i for i in ids[g] if i is not None), default=None)
    kept = simhash.keep_one_per_group(documents)
    assert kept.columns == documents.columns and kept.count() == len(ids)
    assert {r["doc_id"] for r in kept.collect()} == {min((i for i in own if i is not None), default=None) for own in ids.values()}
    assert simhash.group_documents(empty).count() == 0 and simhash.keep_one_per_group(empty).count() == 0


def test_dense_fingerprints_are_split_by_further_bits(monkeypatch):
    values = np.unique(np.random.default_rng(3).integers(0, 1 << 12, 300).astype(np.uint64) << np.uint64(20))
    monkeypatch.setattr(simhash, "VARIANTS", 5000)
    pairs = np.concatenate(list(simhash.meetings(values, np.full(len(values), 2), np.arange(len(values)), 64)))
    roots = simhash.forest(pairs, len(values))
    expected = np.arange(len(values))
    for _ in values:
        for i, value in enumerate(values):
            near = np.bitwise_count(values ^ value) <= 4
            expected[near] = expected[near].min()
    assert (roots == expected).all()


def test_repeated_passages_match_a_scan_in_order(documents, empty):
    seen, expected = {}, {}
    order = sorted({(r["doc_id"] is None, r["doc_id"], r["text"]) for r in documents.select("doc_id", "text").collect()}, key=lambda k: (k[0], k[1] or 0))
    for key in order:
        own, gone = words(key[2]), set()
        for i in range(len(own) - 19):
            if seen.setdefault(tuple(own[i:i + 20]), (key, i)) != (key, i):
                gone |= set(range(i, i + 20))
        expected[key[1:]] = (" ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone))
    originals = documents.select("doc_id", "text").collect()
    cleaned = found(substring_dedup.drop_repeated_spans(documents).select("doc_id", "text", "n_words", "n_removed"))
    assert cleaned == Counter((r["doc_id"], *expected[r["doc_id"], r["text"]]) for r in originals)
    assert substring_dedup.drop_repeated_spans(empty).count() == 0


def test_quality_features_and_verdicts(documents, empty):
    named = [column.alias(f"f_{name}") for name, column in quality_rules.features().items()]
    order = quality_rules.order_rules(documents)
    assert sorted(order) == sorted(quality_rules.RULES)
    passes = {tuple(o): quality_rules.passes(o, quality_rules.features()) for o in (order, order[::-1])}
    for row in documents.select("text", *named, *[p.alias(f"kept{i}") for i, p in enumerate(passes.values())]).collect():
        text, own = row["text"] or "", words(row["text"])
        triples = list(zip(own, own[1:], own[2:]))
        often, repeated = Counter(triples), set()
        for i, triple in enumerate(triples):
            if often[triple] > 1:
                repeated |= {i, i + 1, i + 2}
        lines = [line for line in text.split("\n") if words(line)]
        features = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row)[1:7] == features
        n, chars, symbols, n_lines, dup, rep = features
        kept = n >= 50 and 2 * rep <= n and 10 * symbols <= n and 2 * dup <= n_lines and 2 * n <= chars <= 15 * n
        assert row["kept0"] == row["kept1"] == kept
    assert quality_rules.keep_good_documents(empty).count() == 0


def test_boilerplate_lines_of_a_site(spark, empty):
    pages = [(i, f"Menu \nbody {i}\n\nrare{'x' if i % 10 else ' notice'}{i % 10 and i}", "big") for i in range(100)]
    pages += [(200, "Menu\nsmall site", "small"), (201, "Menu\nno site", None), (202, None, "big"), (203, "", "big"), (100, "Menu", "big"), (100, "Menu", "big")]
    cleaned = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in
               line_dedup.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()}
    assert cleaned[1] == ("body 1\n\nrarex1", 1) and cleaned[10] == ("body 10\n", 2)
    assert cleaned[200] == ("Menu\nsmall site", 0) and cleaned[201] == ("Menu\nno site", 0)
    assert cleaned[202] == (None, 0) and cleaned[203] == ("", 0) and cleaned[100] == ("", 1)
    assert line_dedup.drop_boilerplate(empty).count() == 0


def test_copies_of_an_article_are_not_boilerplate(spark):
    """Articles are made up: a third of the site's pages are copies of one, some with another last word."""
    pick = random.Random(3)
    prose = lambda: "\n".join(" ".join("".join(pick.choices("aeioulnrst", k=6)) for _ in range(12)) for _ in range(100))
    article = prose()
    texts = [article] * 12 + [f"{article} {word}" for word in ("one", "two", "three", "four", "five", "six", "seven", "eight")] + [prose() for _ in range(40)]
    pages = [(i, f"Menu\n{text}", "site") for i, text in enumerate(texts)]
    cleaned = line_dedup.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: r["text"] for r in cleaned} == dict(enumerate(texts))


@pytest.mark.parametrize("menu_lines", [5, 20, 60, 150])
def test_menus_longer_than_the_pages_are_removed(spark, menu_lines):
    """Pages are made up: all share a menu and differ in two lines."""
    menu = "\n".join(f"entry {i} of the menu leads to part {i * i}" for i in range(menu_lines))
    pages = [(i, f"{menu}\nstory {i} of the day\nby writer {i * 7}", "site") for i in range(200)]
    cleaned = line_dedup.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: r["text"] for r in cleaned} == {i: f"story {i} of the day\nby writer {i * 7}" for i in range(200)}


def test_token_totals_follow_inserts_deletes_and_revisions(spark, tmp_path):
    table = lambda rows: spark.createDataFrame(rows, "source string, lang string, tokenizer string, n_tokens long")
    path = str(tmp_path)
    assert token_rollups.totals(spark, path).count() == 0
    token_rollups.commit_batch(token_rollups.changes(None, table([])), path, "0")
    assert token_rollups.totals(spark, path).count() == 0
    first = [("a", "en", "v1", 5), ("a", "en", "v1", 7), ("b", None, "v1", 3), ("b", None, "v1", None)]
    token_rollups.commit_batch(token_rollups.changes(None, table(first)), path, "1")
    token_rollups.commit_batch(token_rollups.changes(None, table(first)), path, "1")  # delivered twice
    assert found(token_rollups.totals(spark, path)) == Counter([("a", "en", "v1", 2, 12), ("b", None, "v1", 2, 3)])
    token_rollups.commit_batch(token_rollups.changes(table(first[:1]), table([("a", "en", "v1", 9)])), path, "2")
    token_rollups.commit_batch(token_rollups.changes(table(first[2:]), None), path, "3")
    table([("a", "en", "v1", 1000)]).selectExpr("source", "lang", "tokenizer", "1L AS n_documents", "n_tokens", "'lost' AS attempt").write.mode("append").parquet(f"{path}/deltas")
    assert found(token_rollups.totals(spark, path)) == Counter([("a", "en", "v1", 2, 16)])


def test_language_model_learns_and_keeps_exact_counts(spark, documents, empty):
    held = documents.selectExpr("doc_id", "text", "doc_id % 4 = 0 AS held_out")
    scores = pitman_yor.score_documents(held).collect()
    counts = Counter()
    for r in held.collect():
        if not r["held_out"]:
            counts.update([*words(re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")), None])
    assert len(scores) == documents.count() and {r["train_tokens"] for r in scores} == {sum(counts.values())}
    texts = {r["doc_id"]: r["text"] for r in documents.collect() if r["doc_id"] is not None}
    for r in scores:
        if r["doc_id"] is not None:
            own = [*words(re.sub("[A-Z]", lambda m: m[0].lower(), texts[r["doc_id"]] or "")), None]
            base = sum(np.log10((counts[w] + 0.1) / (sum(counts.values()) + 0.1 * (len(counts) + 1))) for w in own)
            assert (r["n_tokens"], r["n_known"]) == (len(own), sum(counts[w] > 0 for w in own)) and abs(base - r["base_score"]) < 1e-6 * max(1, abs(base))
    out = [r for r in scores if r["held_out"]]
    assert sum(r["score"] for r in out) > sum(r["base_score"] for r in out)
    assert pitman_yor.score_documents(empty.selectExpr("doc_id", "text", "true AS held_out")).count() == 0


def test_language_model_keeps_both_halves_of_a_doubled_table(spark):
    docs = spark.createDataFrame([(i, "some words " * i, False) for i in range(1, 5)], "doc_id long, text string, held_out boolean")
    scores = pitman_yor.score_documents(docs.union(docs)).collect()
    assert Counter((r["doc_id"], r["n_tokens"]) for r in scores) == {(i, 2 * i + 1): 2 for i in range(1, 5)}


@pytest.mark.parametrize("shared", [0, 5, 50_000])
def test_probabilities_of_all_words_add_up(spark, shared):
    """After each word, the vocabulary and one unknown word share the whole probability.

    Scores of texts with one and two words give the table of these probabilities, up to a factor
    for each word that cancels out along any text; its largest eigenvalue is 1 if all rows add up to 1.
    """
    known = ["a", "b", "c", "d", "e", "unknown"]
    learn = [(None, "a b a c a b b c a a d a b a b a e " * 3, False), (None, "b c d", False)]
    texts = ["", *known, *(f"{v} {w}" for v in known for w in known)]
    docs = spark.createDataFrame(learn + [(i, text, True) for i, text in enumerate(texts)], "doc_id long, text string, held_out boolean")
    chance = {texts[r["doc_id"]]: 10 ** r["score"] for r in pitman_yor.score_documents(docs, shared).collect() if r["doc_id"] is not None}
    table = np.array([[chance[""], *[1.0] * len(known)], *([chance[v], *(chance[f"{v} {w}"] / chance[w] for w in known)] for v in known)])
    assert abs(max(np.linalg.eigvals(table).real) - 1) < 1e-6


def test_rare_words_predict_the_word_after_them(spark):
    """Texts are made up: each of many rare words is always followed by a partner of its own."""
    pick = random.Random(5)
    pairs = [f"left{i} right{i}" for i in range(300)]
    learn = [(i, " ".join(pick.choices(pairs, k=40)), False) for i in range(60)]
    probe = [(1000, " ".join(pairs[:50]), True), (1001, " ".join(f"left{i} right{i + 1}" for i in range(50)), True)]
    docs = spark.createDataFrame(learn + probe, "doc_id long, text string, held_out boolean")
    for shared in (0, 100, 50_000):
        scores = {r["doc_id"]: r["score"] for r in pitman_yor.score_documents(docs, shared).collect()}
        assert scores[1000] > scores[1001] + 50


def test_dealt_tokens_are_packed(spark):
    """What is sent for each token takes much less than its numbers do (texts are made up)."""
    pick, words = random.Random(3), [f"w{i}" for i in range(200)]
    texts = [" ".join(pick.choices(words, [1 / (i + 1) for i in range(200)], k=1000)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "false AS held_out").coalesce(1)
    codes, counts = np.unique(np.concatenate([pitman_yor.token_codes(text) for text in texts]), return_counts=True)
    vocabulary = spark.sparkContext.broadcast(pitman_yor.Vocabulary(codes, counts, int(counts.sum()), len(codes)))
    sent = pitman_yor.deal(docs, vocabulary, 1).selectExpr("sum(length(places) + length(docs) + length(contexts))").first()[0]
    assert sent < 0.7 * 4 * counts.sum()
