"""Settings objects: text analysis, BM25 and RM3 parameters, size limits.

The values default to the ones the experiments use: 1,000 candidates per
query, RM3 with 10 feedback passages and 10 feedback terms at an
original-query weight of 0.6, re-ranking of the top 100 in batches of 16.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass

from quarry.functions.stopwords import ENGLISH_STOP_WORDS

TOKENIZERS = ("unicode", "english")
STEMMERS = (None, "porter")


@dataclass(frozen=True)
class Analyzer:
    """How text becomes index terms.

    tokenizer
        ``unicode``: lower-cased maximal runs of Unicode letters and digits.
        ``english``: maximal runs of ASCII letters and digits, lower-cased,
        dropping tokens over ``max_token_chars`` characters, with more than
        ``max_digits`` digits, or with three equal letters in a row.
    stopwords
        Words removed one by one after tokenizing (repeats of kept words stay).
    stemmer
        ``None`` or ``"porter"`` (Porter, 1980), applied to kept tokens.
    """

    tokenizer: str = "unicode"
    stopwords: tuple[str, ...] = ENGLISH_STOP_WORDS
    stemmer: str | None = None
    max_token_chars: int = 20
    max_digits: int = 4

    def __post_init__(self) -> None:
        if self.tokenizer not in TOKENIZERS:
            raise ValueError(f"unknown tokenizer {self.tokenizer!r}; use one of {TOKENIZERS}")
        if self.stemmer not in STEMMERS:
            raise ValueError(f"unknown stemmer {self.stemmer!r}; use one of {STEMMERS}")
        object.__setattr__(self, "stopwords", tuple(self.stopwords))

    @classmethod
    def unicode(cls, stopwords=ENGLISH_STOP_WORDS) -> "Analyzer":
        return cls(tokenizer="unicode", stopwords=stopwords, stemmer=None)

    @classmethod
    def english(cls, stopwords=ENGLISH_STOP_WORDS) -> "Analyzer":
        """The classic English analyzer: ASCII tokens, length rules, Porter stems."""
        return cls(tokenizer="english", stopwords=stopwords, stemmer="porter")

    def settings(self) -> dict:
        d = asdict(self)
        d["stopwords"] = list(self.stopwords)
        return d

    def digest(self) -> str:
        raw = json.dumps(self.settings(), sort_keys=True).encode("utf-8")
        return hashlib.sha256(raw).hexdigest()[:16]


@dataclass(frozen=True)
class Bm25Params:
    """BM25 constants: document tf saturation k1, length normalization b, query tf saturation k3."""

    k1: float = 1.2
    b: float = 0.75
    k3: float = 8.0
    score_decimals: int = 6


@dataclass(frozen=True)
class Rm3Params:
    """RM3 pseudo-relevance feedback.

    ``original_weight`` is the weight of the original query (lambda); the
    relevance model gets ``1 - original_weight``.  Feedback terms must have
    ``min_df <= df <= max_df_ratio * N``.
    """

    fb_docs: int = 10
    fb_terms: int = 10
    original_weight: float = 0.6
    min_df: int = 2
    max_df_ratio: float = 0.1
    rm_decimals: int = 9


@dataclass(frozen=True)
class Limits:
    """Size bounds under which a side of a join is broadcast.

    A side is broadcast only when an upper bound on its row count, computed
    from table counts rather than guessed, is at most ``broadcast_rows``, and
    where rows carry text, when that text has at most ``broadcast_text_bytes``.
    Above it the join falls back to a shuffle join, where adaptive query
    execution can still split skewed partitions.
    """

    broadcast_rows: int = 2_000_000
    broadcast_text_bytes: int = 256 * 1024 * 1024
    # Largest set of passage ids listed in a filter on the docno-bucketed postings
    # or docstore, so that only their buckets are read.
    prune_docs: int = 10_000
    # Largest set of query terms listed in a filter on the postings scan; the
    # postings are sorted by term inside each bucket, so Parquet skips the row
    # groups and pages of other terms (interactive and small batches).
    prune_terms: int = 256
    # Most query-term rows, and most of these rows times passages, whose scores are summed
    # by a grouping; more are scored in blocks of passages.
    scored_terms: int = 200_000
    summed_pairs: int = 100_000_000


DEFAULT_LIMITS = Limits()


@dataclass(frozen=True)
class RerankParams:
    top_k: int = 100
    batch_size: int = 16
    score_decimals: int | None = None


@dataclass(frozen=True)
class EvalParams:
    rr_k: int = 10
    ndcg_k: int = 10
    recall_k: int = 100
    min_label: int = 1
    missing_rank: int = 1000

    @property
    def measures(self) -> tuple[str, str, str]:
        """Names of the measure columns under these depths."""
        return f"rr_at_{self.rr_k}", f"ndcg_at_{self.ndcg_k}", f"recall_at_{self.recall_k}"
