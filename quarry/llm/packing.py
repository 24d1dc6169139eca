"""Pack tokenized documents into training sequences of several context sizes, without padding.

Context sizes are the powers of two up to the longest window.  A document
longer than that fills whole windows first; what is left of it, like any
shorter document, is routed to the smallest size that holds it.  Sizes are
packed from the longest down: a window starts with the longest piece of its
own size, and its gap is filled with the longest pieces of shorter sizes
that fit, the last one cut where nothing fits.  Windows are then dealt to
training steps so that all steps cost about the same.

Packing works on a bounded run of consecutive rows at a time, inside the
task that tokenizes them, so no text or token is shuffled.  Shuffle the
documents first where neighbours should not share a sequence.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.text import filled

WINDOW = 2048
# Documents that end up shorter than this share a window of this size.
SHORTEST_CONTEXT = 256
END_OF_TEXT = 1
# Tokens of one training step, and tokens packed together (memory: 4 bytes each, several copies).
STEP_TOKENS = 1 << 17
RUN_TOKENS = 1 << 21
# How byte-level BPE vocabularies of this kind split text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer texts are encoded in parts of about this many characters.
PART_CHARS = 1 << 18
# A space between two other characters always starts a new word, so text may be cut before it.
LONG_SPACE = 1 << 16
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")  # more than the fast encoder can take at once
_BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")


class Encoder:
    """Encodes text as a byte-level BPE ``tokenizers`` JSON file says, mostly with the faster ``tiktoken``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError(f"{path} is no byte-level BPE vocabulary")
        # Such files write a byte as itself where it is printable, and else as the next character from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.fast = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.exact = Tokenizer.from_file(path)
        names = sorted(self.special, key=len, reverse=True)
        self.around_special = re.compile(f"({'|'.join(map(re.escape, names))})") if names else None

    def ids(self, text: str) -> np.ndarray:
        """Token ids of ``text`` as unsigned 32-bit numbers; a special token's name in the text is that token."""
        found: list[int] = []
        for part in self.around_special.split(text) if self.around_special else [text]:
            if part in self.special:
                found.append(self.special[part])
                continue
            start = 0
            while start < len(part):
                cut = _BEFORE_WORD.search(part, start + PART_CHARS) if len(part) - start > PART_CHARS else None
                end = cut.start() if cut else len(part)
                piece = part[start:end]
                if end - start >= LONG_SPACE and _LONG_SPACE.search(piece):
                    found += self.exact.encode(piece, add_special_tokens=False).ids
                else:
                    found += self.fast.encode_ordinary(piece)
                start = end
        return np.array(found, "<u4")


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, loaded once for each Python process."""
    return Encoder(path)


def plan_windows(lengths: list[int], window: int = WINDOW, shortest: int = SHORTEST_CONTEXT
                 ) -> tuple[list[tuple[int, int, int, int, int]], list[int]]:
    """Pieces (document, start, length, sequence, offset) and the size of each sequence.

    Every token is in one piece and every sequence is full: its size is a
    power of two, at most ``window`` (itself a power of two).
    """
    pieces, sizes = [], []
    waiting: list[list[tuple[int, int]]] = [[] for _ in range(window + 1)]
    filled_sizes = 0  # bit n is set while a piece of n tokens waits
    left = 0
    for doc, length in enumerate(lengths):
        whole = length - length % window
        for start in range(0, whole, window):
            pieces.append((doc, start, window, len(sizes), 0))
            sizes.append(window)
        if rest := length - whole:
            waiting[rest].append((doc, whole))
            filled_sizes |= 1 << rest
            left += rest
    while left:
        longest = filled_sizes.bit_length() - 1
        size = max(shortest, 1 << (longest - 1).bit_length())
        if size > left:  # the last tokens fill ever shorter windows
            size = 1 << (left.bit_length() - 1)
        offset = 0
        while offset < size:
            gap = size - offset
            n = (filled_sizes & ((2 << gap) - 1)).bit_length() - 1
            if n < 1:  # all pieces are longer than the gap: cut the shortest
                longer = filled_sizes >> gap
                n = gap + (longer & -longer).bit_length() - 1
            doc, start = waiting[n].pop()
            if not waiting[n]:
                filled_sizes ^= 1 << n
            taken = min(n, gap)
            if rest := n - taken:
                waiting[rest].append((doc, start + taken))
                filled_sizes |= 1 << rest
            pieces.append((doc, start, taken, len(sizes), offset))
            offset += taken
        left -= size
        sizes.append(size)
    return pieces, sizes


def balance_steps(pieces: list[tuple[int, int, int, int, int]], sizes: list[int], step_tokens: int) -> list[int]:
    """The training step of each sequence, with about equal attention cost (tokens times context) in all steps."""
    cost = [0] * len(sizes)
    for _, _, length, sequence, _ in pieces:
        cost[sequence] += length * length
    cost = [c + s * WINDOW for c, s in zip(cost, sizes)]  # attention, and what every token costs
    steps = max(1, round(sum(sizes) / step_tokens))
    heap, dealt = [(0, s) for s in range(steps)], [0] * len(sizes)
    for sequence in sorted(range(len(sizes)), key=lambda s: -cost[s]):
        total, step = heap[0]
        dealt[sequence] = step
        heapq.heapreplace(heap, (total + cost[sequence], step))
    return dealt


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                   step_tokens: int = STEP_TOKENS, run_tokens: int = RUN_TOKENS) -> DataFrame:
    """One row per piece of a document, with its tokens and its place in a training sequence.

    Columns: id, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit token ids),
    ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence),
    ``sequence_length`` (a power of two, all of it filled) and ``step_id``.
    ``tokenizer`` is the path of a ``tokenizers`` JSON file that every
    executor can open.  Each document ends with token 1, so null and empty
    texts have one token.  Every row is packed on its own, rows that repeat
    an id included.  Other columns are ignored.
    """
    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                        ("sequence_length", pa.int32()), ("step_id", pa.int64())])
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        # Numbers of different tasks never meet: the partition's number is in the upper bits.
        sequence_base = step_base = TaskContext.get().partitionId() << 33
        ids: list[int] = []
        tokens: list[bytes] = []
        size = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence_base, step_base
            lengths = [len(t) // 4 for t in tokens]
            pieces, sizes = plan_windows(lengths, window)
            steps = balance_steps(pieces, sizes, step_tokens)
            for at in range(0, len(pieces), 4096):
                part = pieces[at:at + 4096]
                yield pa.record_batch([
                    pa.array([ids[d] for d, *_ in part], pa.int64()),
                    pa.array([p[1] for p in part], pa.int64()),
                    pa.array([p[2] for p in part], pa.int64()),
                    pa.array([tokens[d][4 * s:4 * (s + n)] for d, s, n, *_ in part], pa.binary()),
                    pa.array([lengths[p[0]] for p in part], pa.int64()),
                    pa.array([sequence_base + p[3] for p in part], pa.int64()),
                    pa.array([p[4] for p in part], pa.int64()),
                    pa.array([sizes[p[3]] for p in part], pa.int32()),
                    pa.array([step_base + steps[p[3]] for p in part], pa.int64())], schema=schema)
            sequence_base += len(sizes)
            step_base += max(steps, default=-1) + 1

        for batch in batches:
            texts = batch.column(1)
            for at in range(0, len(texts), 256):
                ids += batch.column(0).slice(at, 256).to_pylist()
                new = [encoder.ids(t).tobytes() + end for t in texts.slice(at, 256).to_pylist()]
                tokens += new
                size += sum(map(len, new)) // 4
                if size >= run_tokens:
                    yield from packed()
                    ids, tokens, size = [], [], 0
        if tokens:
            yield from packed()

    packed = docs.select(F.col(id_col).cast("long").alias("id"), filled(F.col(text_col)).alias("text")).mapInArrow(
        pack, "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
              "sequence_length int, step_id long")
    return packed.withColumnRenamed("id", id_col)
