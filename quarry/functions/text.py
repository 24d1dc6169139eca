"""Text expressions: query cleaning and tokenization, all JVM-side.

Patterns use Java regex Unicode classes so that letters and digits of every
script count as word characters, the same way Python's Unicode-aware
``\\w`` does for the reference's cleaning rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.config import Analyzer
from quarry.functions import sql_fragments as sq

# Any run of characters that is not a Unicode letter, Unicode digit or '_'.
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
# A maximal run of Unicode letters and digits.
UNICODE_TOKEN = r"[\p{L}\p{N}]+"
# A maximal run of ASCII letters and digits.
ASCII_TOKEN = r"[A-Za-z0-9]+"
# Three equal letters in a row.
TRIPLE_LETTER = r"([a-z])\1\1"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_query(text) -> Column:
    """Punctuation runs to one space, then trim; case, '_' and non-ASCII letters are kept.

    Idempotent: cleaning a cleaned string changes nothing.
    """
    return F.trim(F.regexp_replace(_col(text), NON_WORD_RUN, " "))


def raw_tokens(text, analyzer: Analyzer) -> Column:
    """Array of lower-cased tokens before stop-word removal and stemming.

    Null text gives an empty array.
    """
    t = F.coalesce(_col(text), F.lit(""))
    if analyzer.tokenizer == "unicode":
        return F.regexp_extract_all(F.lower(t), F.lit(UNICODE_TOKEN), 0)
    toks = F.transform(F.regexp_extract_all(t, F.lit(ASCII_TOKEN), 0), lambda x: F.lower(x))
    max_chars = analyzer.max_token_chars
    max_digits = analyzer.max_digits
    return F.filter(
        toks,
        lambda x: (F.length(x) <= max_chars)
        & (F.length(F.regexp_replace(x, r"[^0-9]", "")) <= max_digits)
        & ~x.rlike(TRIPLE_LETTER),
    )


def kept_tokens(text, analyzer: Analyzer) -> Column:
    """Tokens with stop words removed one by one, in text order (repeats stay)."""
    toks = raw_tokens(text, analyzer)
    stop = list(analyzer.stopwords)
    if not stop:
        return toks
    return F.filter(toks, lambda x: ~x.isin(stop))


# Reference SQL (DuckDB): every topic with its cleaned text.
CLEAN_QUERY_SQL = f"SELECT qid, {sq.clean('query')} AS query FROM topics"
