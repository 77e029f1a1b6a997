"""Aligned tokens against a plain version on whole tables; the texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from viewscope.llm.byte_bpe import byte_table
from viewscope.llm.tokenizer_alignment import PIECE_FILE, align, linked_pairs, piece_bytes, score_links, shared_cuts

SCHEMA = "doc_id long, text string, pairs int, N_A string, best int"


def rows() -> list[tuple]:
    pick = random.Random(4)
    words = ["".join(pick.choices("aeioulnrst", k=pick.randint(1, 11))) for _ in range(80)] + ["naïve", "日本語", "🙂🙂", "<|endoftext|>", "<s>", "don't", "x́", "=" * 300]
    texts = [pick.choice(["", " "]) + "".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\n", ", ", " \t"]) for _ in range(pick.randint(1, 90))) for _ in range(60)]
    texts += [None, "", " ", "a", "held ▁ apart", "y" * 9000 + "z" * 5000, texts[0], texts[0]]
    made = [(i, text, 1, "x", 2) for i, text in enumerate(texts)]
    return made + [made[3], made[3], (None, texts[4], None, None, None)]


def test_shared_cuts_are_all_common_ends():
    pick = random.Random(3)
    for _ in range(1000):
        ours, theirs, lasts, expected, begin = [], [], [], [], 0
        for _ in range(pick.randint(1, 5)):
            size, density = pick.randint(1, 60), (pick.random(), pick.random())
            for ends, d in zip((ours, theirs), density):
                ends += [begin + i for i in range(1, size) if pick.random() < d] + [begin + size]
            begin += size
            lasts.append([len(ours) - 1, len(theirs) - 1])
        expected = [[ours.index(end), theirs.index(end)] for end in sorted({*ours} & {*theirs})]
        assert shared_cuts(np.array(ours), np.array(theirs), np.array(lasts)).tolist() == expected


def plain_groups():
    """The function that lists the groups of a text, each as the ids of both sides."""
    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
    code, pieces = {c: b for b, c in enumerate(byte_table())}, piece_bytes(model)

    def groups(text):
        ours, theirs = bpe.encode(" " + (text or ""), add_special_tokens=False).ids, model.encode(text or "")
        sides = [(ours, [bytes(code[c] for c in bpe.id_to_token(i)) for i in ours]), (theirs, [pieces[i] for i in theirs])]
        if not text or any(b"".join(tokens) != b" " + text.encode() for _, tokens in sides):
            return []
        ends = [list(accumulate(map(len, tokens))) for _, tokens in sides]
        found, begin = [], 0
        for end in sorted({*ends[0]} & {*ends[1]}):
            found.append(tuple([i for i, e in zip(ids, own) if begin < e <= end] for (ids, _), own in zip(sides, ends)))
            begin = end
        return found

    return groups


@pytest.mark.parametrize("common_pairs", [500_000, 20])
def test_documents_match_a_plain_version(spark, common_pairs):
    made = rows()
    groups_of = plain_groups()
    groups = {text: groups_of(text) for text in {r[1] for r in made}}
    links = {text: Counter((a, b) for own in found for a in own[0] for b in own[1]) for text, found in groups.items()}
    documents = Counter(pair for r in made for pair in links[r[1]])
    most = {}
    for (a, _), n in documents.items():
        most[a] = max(n, most.get(a, 0))
    expected = Counter()
    for r in made:
        found, own = groups[r[1]], links[r[1]]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        expected[r[0], sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), sum(own.values()),
                 sum(n for pair, n in own.items() if documents[pair] == most[pair[0]]), sum(n * documents[pair] for pair, n in own.items()),
                 hashlib.sha256(text.encode()).hexdigest() if found else ""] += 1
    scored = score_links(spark.createDataFrame(made, SCHEMA).repartition(3), common_pairs=common_pairs)
    assert Counter(tuple(r) for r in scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()) == expected


def test_large_groups_are_counted_without_listing_them():
    ours, theirs = np.array([7] * 100 + [8, 8]), np.array([3] * 90 + [4, 5, 5])
    found = linked_pairs(ours, theirs, np.array([100, 1, 1]), np.array([91, 1, 1]), np.array([0, 0, 2]))
    assert list(zip(*(column.tolist() for column in found))) == [(0, 7, 3, 9000), (0, 7, 4, 100), (0, 8, 5, 1), (2, 8, 5, 1)]


def test_aligned_columns_hold_ids_and_groups(spark):
    row = align(spark.createDataFrame([("don't stop",), (None,)], "text string")).collect()
    a_ids, b_ids, a_sizes, b_sizes = (np.frombuffer(row[0][c], "<u4") for c in ("a_ids", "b_ids", "a_sizes", "b_sizes"))
    assert (a_sizes.sum(), b_sizes.sum(), len(a_sizes)) == (len(a_ids), len(b_ids), len(b_sizes)) and row[1]["a_ids"] == b""


def test_empty_table(spark):
    assert score_links(spark.createDataFrame([], "doc_id long, text string")).count() == 0
