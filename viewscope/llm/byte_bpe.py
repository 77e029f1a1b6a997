"""Byte-level BPE encoding and decoding of documents.

The tokenizers library encodes Arrow batches with a vocabulary given as ranks.  Texts are cut
into pieces first, and each task has the library encode a piece once and remembers its ids,
as most pieces are words that return all the time.  That library works on characters, so every
byte stands for one printable character (the byte table); decoding reverses the table and joins
the bytes of a whole text before reading them as UTF-8, because a character may be split
between tokens.  Token ids are stored as training shards hold them: little-endian unsigned
32-bit integers in one binary value (``numpy.frombuffer(value, "<u4")``).
"""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewscope.llm.shared import map_text, read_table

# How a text is cut into the pieces that are encoded separately.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_50k.tiktoken"
# Characters of pieces whose ids a task remembers before it starts anew: about 25 MB.
KNOWN_CHARS = 1_000_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in order of their ids, which count up from zero."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError(f"the ranks in {path} do not count up from zero")
    return tokens


def byte_table() -> list[str]:
    """One printable character per byte: itself where Latin-1 prints it, else from U+0100 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    table = {b: chr(b) for b in printable}
    for n, b in enumerate(b for b in range(256) if b not in table):
        table[b] = chr(256 + n)
    return [table[b] for b in range(256)]


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two tokens whose merge makes ``token``: merging its bytes by lower ranks ends there."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= ranks[token]:
            return None
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


@lru_cache(maxsize=4)
def bpe_model(path: str) -> tuple[dict[str, int], list[tuple[str, str]]]:
    """Vocabulary and merges, in printable characters, that encode as the rank file at ``path`` says."""
    tokens, table = read_ranks(path), byte_table()
    ranks = {t: i for i, t in enumerate(tokens)}
    shown = {t: "".join(table[b] for b in t) for t in tokens}
    merges = [m for t in tokens if len(t) > 1 and (m := last_merge(t, ranks))]
    return {shown[t]: i for t, i in ranks.items()}, [(shown[a], shown[b]) for a, b in merges]


def rank_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def character_starts(text: bytes, token_bytes: np.ndarray) -> np.ndarray:
    """For each token, the character of ``text`` that holds its first byte.

    ``token_bytes`` are the tokens' lengths in bytes.  Tokens that share a split character
    name the same one.
    """
    if not len(token_bytes):
        return np.zeros(0, "<u4")
    character = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80) - 1
    return character[np.cumsum(token_bytes) - token_bytes].astype("<u4")


class PieceIds(dict):
    """Packed token ids by piece; the tokenizers library encodes a piece when it is first asked for."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        from tokenizers.models import BPE

        self.tokenize = BPE(vocabulary, merges, ignore_merges=True).tokenize
        self.table = byte_table()
        self.chars = 0

    def __missing__(self, piece: str) -> bytes:
        tokens = self.tokenize(piece.encode().decode("latin-1").translate(self.table))
        self[piece] = packed = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        self.chars += len(piece)
        return packed

    def forget(self) -> None:
        self.clear()
        self.chars = 0


def encode(docs: DataFrame, tokenizer_dir: str | None = None, text_column: str = "text") -> DataFrame:
    """Add the token ids of every whole text, without special tokens.

    New columns: ``n_tokens`` (long), ``token_ids`` and ``token_starts`` (packed as the module
    says): the ids, and the character of the text each token starts in.  A null text is
    encoded as an empty one, which has no tokens.  ``tokenizer_dir`` holds the rank file and
    defaults to the environment variable TOKENIZER_DIR; only the Spark driver reads it.
    """
    path = rank_path(tokenizer_dir)
    model = docs.sparkSession.sparkContext.broadcast((*bpe_model(path), [len(t) for t in read_ranks(path)]))

    def start():
        vocabulary, merges, lengths = model.value
        known, lengths = PieceIds(vocabulary, merges), np.array(lengths)
        split, ids_of = regex.compile(SPLIT_PATTERN).findall, known.__getitem__

        def compute(texts):
            counts, ids, starts = [], [], []
            for text in texts:
                packed = b"".join(map(ids_of, split(text or "")))
                tokens = np.frombuffer(packed, "<u4")
                counts.append(len(tokens))
                ids.append(packed)
                starts.append(character_starts((text or "").encode(), lengths[tokens]).tobytes())
                if known.chars > KNOWN_CHARS:
                    known.forget()
            return [pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), pa.array(starts, pa.binary())]

        return compute

    return map_text(docs, text_column, [T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType()),
                                        T.StructField("token_starts", T.BinaryType())], start)


def decode(encoded: DataFrame, tokenizer_dir: str | None = None, ids_column: str = "token_ids") -> DataFrame:
    """Add the column ``decoded``: the text that packed token ids stand for.

    The bytes of all tokens are joined before they are read as UTF-8, so characters split
    between tokens come back whole.  Where the ids themselves end inside a character, as in a
    shard cut at a fixed length, U+FFFD stands for it.  Null ids give an empty text.
    """
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_path(tokenizer_dir)))

    def start():
        pieces = tokens.value

        def compute(values):
            return [pa.array([b"".join([pieces[i] for i in np.frombuffer(v or b"", "<u4").tolist()]).decode("utf-8", "replace")
                              for v in values], pa.string())]

        return compute

    return map_text(encoded, ids_column, [T.StructField("decoded", T.StringType())], start)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both.

    One row per document: its number of tokens, the SHA-256 of the packed ids and the SHA-256
    of the decoded text, which equals that of the original text.
    """
    coded = encode(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return decode(coded.select("doc_id", "n_tokens", "token_ids")).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
