"""Quality rules from how well a text compresses.

Text that repeats itself compresses far better than prose of its length, and
encoded or random data far worse.  The ratio is taken over the whole document,
where repeats can be far apart, and over fixed chunks, where a bad part isn't
hidden by the rest.  What is usual depends on the length, since short texts
hardly compress: every length has its own band of ratios.  Counts of words,
symbols and repeats that are independent of compression come along.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import filled

# From so many bytes on, the compressed share of a text lies between these bounds.  Shorter texts aren't judged.
BANDS = (
    (128, 0.42, 1.00),
    (256, 0.38, 0.95),
    (512, 0.33, 0.88),
    (1024, 0.30, 0.80),
    (4096, 0.25, 0.72),
    (16384, 0.22, 0.70),
)
CHUNK_BYTES = 4096
# A document goes when more than this share of its bytes lies in chunks outside their band.
MOST_ODD = 0.5
LEVEL = 3
# Fewer words, or a larger share of words in repeated runs of three, fail whatever the compression.
FEWEST_WORDS = 50
MOST_REPEATED = 0.5

_SPACES, _SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
_FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "ratio double, odd_share double, in_band boolean")


def usual(size: int, ratio: float) -> bool:
    """Whether a text of ``size`` bytes may compress to the share ``ratio``."""
    band = next((b for b in reversed(BANDS) if size >= b[0]), None)
    return band is None or band[1] <= ratio <= band[2]


def repeated_words(words: list[bytes], run: int = 3) -> int:
    """Words that lie in a run of ``run`` words found twice or more, the first occurrence included."""
    runs = list(zip(*(words[i:] for i in range(run))))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    inside = bytearray(len(words))
    for at, r in enumerate(runs):
        if counts[r] > 1:
            inside[at:at + run] = b"\1" * run
    return sum(inside)


def measure(text: str, compressor: zstandard.ZstdCompressor) -> tuple:
    """The values of ``text_measures`` for one text."""
    data = text.encode()
    words = data.split()  # bytes: at ASCII white space only
    lines = [line for line in data.split(b"\n") if line.strip()]
    ratio = len(compressor.compress(data)) / max(1, len(data))
    odd = 0
    for at in range(0, len(data), CHUNK_BYTES) if len(data) > CHUNK_BYTES else ():
        chunk = data[at:at + CHUNK_BYTES]
        odd += 0 if usual(len(chunk), len(compressor.compress(chunk)) / len(chunk)) else len(chunk)
    odd_share = odd / max(1, len(data))
    return (len(words), len(text) - len(data) + len(data.translate(None, _SPACES)), len(data) - len(data.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), ratio, odd_share,
            usual(len(data), ratio) and odd_share <= MOST_ODD)


def text_measures(text: Column) -> Column:
    """Counts and compression of a text as a struct; null counts as empty.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal
    to an earlier one, blank ones aside), ``n_repeat_words``, ``ratio``
    (compressed bytes to bytes), ``odd_share`` (of bytes in chunks outside
    their band) and ``in_band`` (whether the text passes).
    """
    @F.pandas_udf(_FIELDS)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        names = [f.split()[0] for f in _FIELDS.split(", ")]
        for batch in batches:
            yield pd.DataFrame([measure(t, compressor) for t in batch], columns=names)

    return measured(filled(text))


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, the measures of ``text_measures``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts with too few or mostly repeated words; a text
    is ``kept`` if it passes that and its compression is usual.  Null and
    empty texts have no words and fail.  Rows that repeat stay, other columns are ignored.
    """
    failed = (F.col("n_words") < FEWEST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (docs.select(F.col(id_col).alias("id"), text_measures(F.col(text_col)).alias("m")).select("id", "m.*")
            .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("in_band"))
            .drop("in_band").withColumnRenamed("id", id_col))
