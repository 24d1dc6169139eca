"""Group the spelling variants of a corpus's words with K-d trees over letter counts.

One inserted, deleted or replaced letter changes a word's letter counts by at
most one up and one down.  Words of one length are therefore arranged as a
K-d tree over their letter counts, and each word searches the trees of its
own length and of the length below it, entering only boxes that such a change
can reach.  What is found there is compared letter by letter.

The upper part of a tree cuts the words of a length into cells of bounded
size, which are spread over the cluster; a word is sent to every cell it may
have near words in.  The lower part is built in the task that holds the cell.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.text import filled
from quarry.session import materialize

# Words are maximal runs of the letters a-z and À-ÿ, after A-Z are lower-cased.
MIN_LETTERS = 5
MIN_COUNT = 3
# A word takes the form of a near word that is at least so many times as frequent.
FREQUENCY_RATIO = 2
# Letters are counted by their code modulo this, so that a count vector has a fixed size.
LETTERS = 32
# Words of one cell, and words below which a tree isn't cut further.
CELL_WORDS = 15_000
LEAF_WORDS = 12
# Pairs compared at once: few enough to stay in a processor cache.
BLOCK = 1 << 13

_POINT, _SAME_LENGTH, _LONGER = 0, 1, 2
_CELL = "length int, path long"


def letter_counts(words: Sequence[str]) -> np.ndarray:
    """How often each letter is in each word; counts above 127 are stored as 127, which never hides a near word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % LETTERS
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * LETTERS + codes, minlength=len(words) * LETTERS)
    return np.minimum(counts, 127).reshape(-1, LETTERS).astype(np.int8)


def _one_edit(a: list[str], b: list[str], longer: bool) -> np.ndarray:
    """Which words of ``a`` become the word of ``b`` beside them by one replaced (``longer``: deleted) letter."""
    def letters(words: list[str]) -> np.ndarray:
        return np.array(words).view(np.uint32).reshape(len(words), -1)

    a, b = letters(a), letters(b)
    if not longer:
        return (a != b).sum(axis=1) == 1
    n = b.shape[1]
    ends = np.ones((len(a), 1), bool)
    head = np.argmax(np.hstack([a[:, :n] != b, ends]), axis=1)  # equal letters from the left, and from the right
    tail = np.argmax(np.hstack([(a[:, 1:] != b)[:, ::-1], ends]), axis=1)
    return head + tail >= n


class LetterTree:
    """A K-d tree over the letter counts of words of one length."""

    def __init__(self, words: Sequence[str]):
        self.words = np.array(words, object)
        self.counts = letter_counts(words)
        order, low, high, ranges, children = np.arange(len(words)), [], [], [], []
        waiting = [(0, len(words), -1)]
        while waiting:
            start, end, parent = waiting.pop()
            if parent >= 0:
                children[parent].append(len(low))
            rows = self.counts[order[start:end]]
            low.append(rows.min(axis=0))
            high.append(rows.max(axis=0))
            ranges.append((start, end))
            children.append([])
            if end - start <= LEAF_WORDS or (low[-1] == high[-1]).all():
                continue
            # Cut at the letter whose mean count splits the words most evenly.
            below = rows <= np.floor(rows.mean(axis=0))
            left = below.sum(axis=0)
            letter = np.argmin(np.abs(2 * left - len(rows)))
            side = np.argsort(~below[:, letter], kind="stable")
            order[start:end] = order[start:end][side]
            middle = start + left[letter]
            waiting += [(start, middle, len(low) - 1), (middle, end, len(low) - 1)]
        self.order, self.low, self.high = order, np.array(low), np.array(high)
        self.start, self.end = np.array(ranges).T
        self.children = np.array([c or [-1, -1] for c in children])

    def near(self, words: Sequence[str], longer: bool) -> tuple[np.ndarray, np.ndarray]:
        """Places of all pairs (word of ``words``, word of the tree) that one edit separates.

        ``words`` are as long as those of the tree, or one letter ``longer``.
        """
        words, counts = np.array(words, object), letter_counts(words)
        found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

        def reachable(item: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            own = counts[item]
            less = np.maximum(own - high, 0).sum(axis=1, dtype=np.int16) <= 1
            more = np.maximum(low - own, 0).sum(axis=1, dtype=np.int16) <= (0 if longer else 1)
            return less & more

        everyone = np.arange(len(words))
        waiting = [(part, np.zeros(len(part), np.int64)) for part in np.array_split(everyone, len(everyone) // BLOCK + 1)]
        while waiting:
            item, node = waiting.pop()
            if len(item) > BLOCK:
                half = len(item) // 2
                waiting += [(item[:half], node[:half]), (item[half:], node[half:])]
                continue
            near = reachable(item, self.low[node], self.high[node])
            item, node = item[near], node[near]
            inner = self.children[node, 0] >= 0
            if inner.any():
                waiting.append((np.repeat(item[inner], 2), self.children[node[inner]].ravel()))
            item, node = item[~inner], node[~inner]
            size = self.end[node] - self.start[node]
            for at in np.split(np.arange(len(item)), np.flatnonzero(np.diff(np.cumsum(size) // BLOCK)) + 1):
                n = size[at]
                a = np.repeat(item[at], n)
                b = self.order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.start[node[at]], n)]
                close = reachable(a, self.counts[b], self.counts[b])
                a, b = a[close], b[close]
                step = max(1, (BLOCK * 8) // max(1, len(self.words[0])))
                for i in range(0, len(a), step):
                    edited = _one_edit(list(words[a[i:i + step]]), list(self.words[b[i:i + step]]), longer)
                    found_a.append(a[i:i + step][edited])
                    found_b.append(b[i:i + step][edited])
        return np.concatenate(found_a), np.concatenate(found_b)


class Cells:
    """The upper part of the trees: for each length, cuts (letter, count) that lead to cells of bounded size.

    A cell is named by its length and its path: 1 for all words of a length,
    and 2p and 2p + 1 for the two halves of p.
    """

    def __init__(self):
        self.cuts: dict[tuple[int, int], tuple[int, int]] = {}

    def of(self, length: int, counts: np.ndarray, changed: bool, longer: bool = False) -> Iterator[tuple[int, np.ndarray]]:
        """(path, rows): the cell of each row, or with ``changed`` every cell that one edit can lead it to."""
        rows = np.arange(len(counts))
        less, more = np.full(len(rows), changed), np.full(len(rows), changed and not longer)
        waiting = [(1, rows, counts, less, more)]
        while waiting:
            path, rows, counts, less, more = waiting.pop()
            if not len(rows):
                continue
            if (length, path) not in self.cuts:
                yield path, rows
                continue
            letter, most = self.cuts[length, path]
            own = counts[:, letter]
            # A word just beyond the cut gets there by losing (or gaining) the letter, which it can do once.
            for half, here, beside, left in ((2 * path, own <= most, (own == most + 1) & less, less),
                                             (2 * path + 1, own > most, (own == most) & more, more)):
                moved = counts[here | beside]
                by_edit = beside[here | beside]
                moved[by_edit, letter] += 1 if half & 1 else -1
                still = left[here | beside] & ~by_edit
                other = (more if left is less else less)[here | beside]
                waiting.append((half, rows[here | beside], moved, *((other, still) if half & 1 else (still, other))))


def _by_length(words: Sequence[str]) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def cut_into_cells(words: DataFrame, cell_words: int = CELL_WORDS) -> Cells:
    """Cells of at most ``cell_words`` words, unless more than that have equal letter counts.

    Each pass halves the cells that are still too large, at the letter and
    count that split them most evenly.  The driver receives one row for each
    such cell, never words.
    """
    cells, fresh = Cells(), None

    def histogram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spellings, found = batch["word"].to_numpy(), []
            for length, at in _by_length(spellings):
                counts = letter_counts(spellings[at])
                for path, rows in cells.of(length, counts, changed=False):
                    if fresh is None or (length, path) in fresh:
                        code, n = np.unique(np.arange(LETTERS) * 128 + counts[rows], return_counts=True)
                        found.append(np.stack([np.full(len(n), length), np.full(len(n), path), code // 128, code % 128, n]))
            if found:
                yield pd.DataFrame(np.concatenate(found, axis=1).T, columns=["length", "path", "letter", "count", "n"])

    while True:
        counted = (words.select("word").mapInPandas(histogram, f"{_CELL}, letter int, count int, n long")
                   .groupBy("length", "path", "letter", "count").agg(F.sum("n").alias("n")))
        letter = Window.partitionBy("length", "path", "letter")
        cuts = (counted.withColumn("below", F.sum("n").over(letter.orderBy("count"))).withColumn("all", F.sum("n").over(letter))
                .where((F.col("all") > cell_words) & (F.col("below") < F.col("all")))
                .groupBy("length", "path").agg(F.min(F.struct(F.abs(2 * F.col("below") - F.col("all")), "letter", "count")).alias("cut"))
                .collect())
        if not cuts:
            return cells
        cells.cuts |= {(c["length"], c["path"]): (c["cut"]["letter"], c["cut"]["count"]) for c in cuts}
        fresh = {(c["length"], 2 * c["path"] + half) for c in cuts for half in (0, 1)}


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """(a, a_n, b, b_n) for every two of ``words (word, n)`` that one edit separates, each pair once.

    ``words`` is read several times, so pass a stored table.
    """
    cells = cut_into_cells(words, cell_words)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spellings, found = batch["word"].to_numpy(), []
            for length, at in _by_length(spellings):
                counts = letter_counts(spellings[at])
                for role, tree in ((_POINT, length), (_SAME_LENGTH, length), (_LONGER, length - 1)):
                    for path, rows in cells.of(tree, counts, changed=role != _POINT, longer=role == _LONGER):
                        found.append(np.stack([at[rows], *(np.full(len(rows), v) for v in (tree, path, role))]))
            if found:  # one frame for each batch: small ones cost more than what is in them
                at, length, path, role = np.concatenate(found, axis=1)
                yield batch.iloc[at].assign(length=length, path=path, role=role)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, points, tree = None, [], None
        for batch in batches:  # sorted: first the words of a cell, then those that search it
            found = []
            for (length, path, role), rows in batch.groupby(["length", "path", "role"], sort=False):
                if cell != (length, path):
                    cell, points, tree = (length, path), [], None
                if role == _POINT:
                    points.append(rows)
                elif points:
                    if tree is None:
                        held = pd.concat(points)
                        tree = LetterTree(held["word"].to_numpy())
                    a, b = tree.near(rows["word"].to_numpy(), role == _LONGER)
                    pairs = pd.DataFrame({"a": rows["word"].to_numpy()[a], "a_n": rows["n"].to_numpy()[a],
                                          "b": held["word"].to_numpy()[b], "b_n": held["n"].to_numpy()[b]})
                    found.append(pairs if role == _LONGER else pairs[pairs["a"] > pairs["b"]])
            if found:
                yield pd.concat(found)

    # One partition for each cell and more: searching costs time, not bytes, so small partitions aren't merged.
    partitions = max(len(cells.cuts) * 2, words.sparkSession.sparkContext.defaultParallelism * 2)
    return (words.select("word", "n").mapInPandas(place, f"word string, n long, {_CELL}, role int")
            .repartition(partitions, "length", "path").sortWithinPartitions("length", "path", "role")
            .mapInPandas(search, "a string, a_n long, b string, b_n long"))


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words of all texts with at least ``min_letters`` letters and ``min_count`` occurrences."""
    word = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                found.update(word.findall(text.encode().lower().decode()))  # bytes: only A-Z change
            if found:
                yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return (docs.select(filled(F.col(text_col)).alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _follow(forms: DataFrame) -> DataFrame:
    """(word, root): where each word of ``forms (word, form)`` ends that has a form.

    Every pass doubles how far each word has followed; a form is always more
    frequent than the word, so no chain comes back to its start.
    """
    steps = materialize(forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: float = FREQUENCY_RATIO, cell_words: int = CELL_WORDS) -> DataFrame:
    """The words of a corpus and the more usual spellings that they seem to stand for.

    Returns one row per word: ``word``, ``form`` (its most frequent near word,
    if at least ``ratio`` times as frequent; of equally frequent ones the
    first in code-point order), ``root`` (where following the forms ends),
    ``n`` (occurrences), ``n_near`` and ``form_n``.  Near words differ by one
    inserted, deleted or replaced letter.  Only A-Z are lower-cased.  Null
    and empty texts have no words, rows that repeat count again, other
    columns are ignored, and an empty table gives no rows.
    """
    # Few bytes and much work: spread over all cores instead of merged by size.
    words = materialize(count_words(docs, text_col, min_letters, min_count)
                        .repartition(2 * docs.sparkSession.sparkContext.defaultParallelism))
    pairs = materialize(near_words(words, cell_words))
    both = (pairs.select(F.col("a").alias("word"), F.col("a_n").alias("n"), F.struct(-F.col("b_n"), "b").alias("near"))
            .unionByName(pairs.select(F.col("b").alias("word"), F.col("b_n").alias("n"), F.struct(-F.col("a_n"), F.col("a").alias("b")).alias("near")))
            .unionByName(words.select("word", "n", F.lit(None).cast("struct<col1:bigint,b:string>").alias("near"))))
    best = both.groupBy("word", "n").agg(F.count("near").alias("n_near"), F.min("near").alias("near"))
    near_n = -F.col("near.col1")
    best = materialize(best.withColumn("form_n", F.when(near_n >= F.lit(ratio) * F.col("n"), near_n))
                       .withColumn("form", F.when(F.col("form_n").isNotNull(), F.col("near.b"))).drop("near"))
    return best.join(_follow(best), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
