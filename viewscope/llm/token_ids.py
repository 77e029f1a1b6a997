"""Token ids alone, for jobs that need no character positions and read every text once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from viewscope.llm.byte_bpe import SPLIT_PATTERN, rank_path, read_ranks
from viewscope.llm.shared import map_text


def byte_encoder(tokens: list[bytes]) -> tiktoken.Encoding:
    """The byte-level BPE whose tokens, in order of their ids, are given; without special tokens."""
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def add_token_ids(docs: DataFrame, tokenizer_dir: str | None = None, text_column: str = "text") -> DataFrame:
    """Add ``token_ids``: the whole text's ids as little-endian unsigned 32-bit integers.

    A null text has none.  ``tokenizer_dir`` holds the rank file and defaults to TOKENIZER_DIR.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path(tokenizer_dir)))

    def start():
        encode = byte_encoder(tokens.value).encode_ordinary
        return lambda texts: [pa.array([np.array(encode(text or ""), "<u4").tobytes() for text in texts], pa.binary())]

    return map_text(docs, text_column, [T.StructField("token_ids", T.BinaryType())], start)
