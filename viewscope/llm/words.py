"""The words of a batch of texts as arrays, for operators that compare words by position."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


class Words:
    """All words of ``texts`` in order; a word is a stretch without ASCII white space.

    ``starts`` and ``ends`` are the words' places in ``data``, the UTF-8 bytes of all texts, and
    text ``i`` has the words ``first[i]`` to ``first[i + 1]``.  A null text has none.
    """

    def __init__(self, texts: list[str | None]):
        coded = [(text or "").encode() for text in texts]
        self.data = np.frombuffer(b"\n".join([b"", *coded, b""]), np.uint8)
        blank = (self.data == 32) | (self.data - np.uint8(9) < 5)
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        self.blank, self.starts, self.ends = blank, edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, np.cumsum([0, *(len(text) + 1 for text in coded)]))

    def __len__(self) -> int:
        return len(self.starts)

    def codes(self) -> np.ndarray:
        """A number for each word; equal words have equal numbers."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        words = pa.Array.from_buffers(pa.large_binary(), len(self), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[~self.blank])])
        return words.dictionary_encode().indices.to_numpy().astype(np.int64)

    def joined(self, kept: np.ndarray) -> list[str]:
        """Each text's words for which ``kept`` is true, joined by one space."""
        starts, ends = self.starts[kept], self.ends[kept]
        step = np.zeros(len(self.data) + 1, np.int8)
        step[starts] += 1
        step[ends + 1] -= 1
        inside = np.cumsum(step[:-1], dtype=np.int8).view(bool)  # the kept words, each with the blank after it
        out = np.where(self.blank, np.uint8(32), self.data)[inside].tobytes()
        sizes = np.concatenate([[0], np.cumsum(np.where(kept, self.ends - self.starts + 1, 0))])[self.first].tolist()
        return [out[a:max(a, b - 1)].decode() for a, b in zip(sizes, sizes[1:])]
