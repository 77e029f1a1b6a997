"""Text column expressions: word runs in titles and history pre-tokenisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters: Unicode letters, numbers and the underscore.  The class is spelled out
# rather than written \w, whose Unicode form in Java also takes combining marks,
# connector punctuation and the zero-width joiner found inside emoji sequences.
WORD_CLASS = r"\p{L}\p{N}_"

# Maximal runs of word characters; Cyrillic and Latin words are kept whole.
WORD_RUN = rf"[{WORD_CLASS}]+"

# Pre-tokenisation of history text: maximal runs of word characters, or maximal runs of
# other non-space characters ((?U) makes \s Unicode white space).
WORD_OR_PUNCT_RUN = rf"(?U)[{WORD_CLASS}]+|[^{WORD_CLASS}\s]+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def word_runs(text: Column | str) -> Column:
    """Lower-cased word runs of ``text`` in order; an empty array for null or empty text."""
    return F.coalesce(F.regexp_extract_all(F.lower(_c(text)), F.lit(WORD_RUN), 0),
                      F.array().cast("array<string>"))


def pretokenize(text: Column | str) -> Column:
    """Lower-case, turn '_' and '-' into spaces, split into word and punctuation runs."""
    lowered = F.translate(F.lower(_c(text)), "_-", "  ")
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD_OR_PUNCT_RUN), 0),
                      F.array().cast("array<string>"))
