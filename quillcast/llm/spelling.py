"""Spelling variants: words one edit apart, led back to the spelling that is far more frequent.

Two words one edit apart share the first half of the shorter one, or its second half. So words are
dealt by half and length, once as they are and once reversed, and each group is searched for pairs
that share the start. A group is a sorted list. Words next to each other share a prefix, so the edit
matrix of a query against that prefix is worked out once for the whole range of words that have it.
Of each matrix row only the three cells around the diagonal are kept, as others cannot be within one
edit. A range whose prefix is already more than one edit away from the query is skipped unseen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcast.llm.storage import stored
from quillcast.session import ship_package

#: Distinct words that a task counts before it hands them on; about 100 bytes each.
COUNTED_WORDS = 500_000
#: Words of one group of halves that a task searches for; larger groups are searched by several tasks.
GROUP_WORDS = 200_000
#: Words of a length that are searched together, and queries that go through a list at once.
CELL_WORDS, QUERIES = 50_000, 4_000

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def words_of(text: str) -> list[str]:
    """Runs of A-Z, a-z and U+00C0 to U+00FF, with only A-Z lower-cased."""
    return text.encode("latin-1", "replace").translate(_LETTERS).decode("latin-1").split()


def _counted(batches: Iterator[pa.RecordBatch], min_length: int, limit: int) -> Iterator[pa.RecordBatch]:
    held: Counter[str] = Counter()

    def hand_on() -> Iterator[pa.RecordBatch]:
        words = [w for w in held if len(w) >= min_length]
        yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array([held[w] for w in words], pa.int64())})
        held.clear()

    for batch in batches:
        for start in range(0, len(batch), 500):  # few texts at a time are Python objects
            for text in batch.column("text").slice(start, 500).to_pylist():
                held.update(words_of(text))
                if len(held) >= limit:
                    yield from hand_on()
    yield from hand_on()


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2, counted_words: int = COUNTED_WORDS) -> DataFrame:
    """Occurrences ``n`` of each ``word`` in all texts; null texts have none, other columns are ignored."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    parts = texts.mapInArrow(lambda batches: _counted(batches, min_length, counted_words), "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _one_edit_apart(letters: np.ndarray, queries: np.ndarray, shorter: int, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, word) of rows within one edit that share their first ``shared`` letters.

    ``letters`` has a row for each word, in order, of ``shorter`` or ``shorter + 1`` code points and
    zeros after them.
    """
    same = np.minimum.accumulate(letters[1:] == letters[:-1], axis=1)
    common = np.concatenate([[-1], same.sum(axis=1)])  # length of the prefix shared with the word before
    length = (letters > 0).sum(axis=1)
    end = len(letters)

    def ranges(depth: int) -> np.ndarray:
        """Where words with another prefix of this length begin."""
        return np.append(np.nonzero(common < depth)[0], end)

    starts = ranges(shared)
    at = np.searchsorted(starts, queries, "right") - 1
    query, low, high = queries, starts[at], starts[at + 1]
    # Edits between the range's prefix and the query's prefix that is one shorter, as long, one longer.
    left, middle, right = (np.full(len(query), v, np.int8) for v in (1, 0, 1))
    found = []
    for depth in range(shared, shorter + 1):
        if depth == shorter:  # words of this length end here
            ended = letters[low, depth] == 0
            edits = np.where(length[query] == shorter, middle, right)
            found.append((query[ended & (edits == 1)], low[ended & (edits == 1)]))
        starts = ranges(depth + 1)
        first, last = np.searchsorted(starts, low), np.searchsorted(starts, high)
        fan = last - first
        lane = np.repeat(np.arange(len(query)), fan)
        child = np.arange(len(lane)) - np.repeat(np.cumsum(fan) - fan, fan) + first[lane]
        query, low, high = query[lane], starts[child], starts[child + 1]
        letter = letters[low, depth]
        before = letters[query, depth - 1] if depth else np.zeros_like(letter)
        new_left = np.minimum(middle[lane] + 1, left[lane] + (letter != before))
        new_middle = np.minimum(np.minimum(right[lane], new_left) + 1, middle[lane] + (letter != letters[query, depth]))
        new_right = np.minimum(new_middle + 1, right[lane] + (letter != letters[query, depth + 1]))
        keep = (letter > 0) & (np.minimum(np.minimum(new_left, new_middle), new_right) <= 1)
        query, low, high = query[keep], low[keep], high[keep]
        left, middle, right = new_left[keep], new_middle[keep], new_right[keep]
    edits = np.where(length[query] == shorter, left, middle)
    # Two words of the greater length meet in the search for that length.
    near = (edits == 1) & (length[query] == shorter)
    found.append((query[near], low[near]))
    return np.concatenate([q for q, _ in found]), np.concatenate([v for _, v in found])


def _near_words(table: pa.Table) -> pa.Table:
    """For the words to search for in one cell: how many near ones it holds, and the most frequent."""
    table = table.sort_by("turned")
    shorter, reverse = table["shorter"][0].as_py(), table["reversed"][0].as_py()
    half = shorter // 2
    turned = table["turned"].to_pylist()
    words = [w[::-1] for w in turned] if reverse else turned
    letters = np.frombuffer("".join(w.ljust(shorter + 2, "\0") for w in turned).encode("utf-32-le"), np.uint32)
    letters = letters.reshape(len(turned), shorter + 2)
    n = table["n"].to_numpy()
    # By falling count, then by word: the first of a word's near ones is its form.
    order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    starts = np.array(pa.array([w[:half] for w in words]).dictionary_encode().indices)
    sought = np.nonzero(table["sought"].to_numpy(zero_copy_only=False))[0]
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    for at in range(0, len(sought), QUERIES):
        query, other = _one_edit_apart(letters, sought[at : at + QUERIES], shorter, shorter - half if reverse else half)
        if reverse:  # pairs that also share the first half are found there
            new = starts[query] != starts[other]
            query, other = query[new], other[new]
        np.add.at(near, query, 1)
        np.minimum.at(best, query, place[other])
    has = np.nonzero(near)[0]
    form = order[best[has]]
    return pa.table({
        "word": pa.array([words[i] for i in has], pa.string()),
        "n_near": near[has],
        "form_n": n[form],
        "form": pa.array([words[i] for i in form], pa.string()),
    })


def near_words(counts: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """For each ``word`` that has any: its near words' number, and the most frequent with its count.

    ``counts`` has distinct words and their counts ``n``. Near words differ by one inserted, deleted
    or replaced code point. Returns ``word, n_near, form, form_n``; the smaller form in code-point
    order wins among equals. A group of more than ``group_words`` words is sent whole to several
    tasks, each of which searches for its share of the words.
    """
    ship_package(counts.sparkSession)
    length = F.char_length("word")
    turn = F.explode(F.array(F.lit(False), F.lit(True))).alias("reversed")
    sides = counts.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter")).select("*", turn)
    half = F.floor(F.col("shorter") / 2).cast("int")
    turned = F.when(F.col("reversed"), F.reverse("word")).otherwise(F.col("word"))
    sides = sides.select("shorter", "reversed", turned.alias("turned"), "n")
    key = F.xxhash64(F.substring("turned", F.lit(1), F.when(F.col("reversed"), F.col("shorter") - half).otherwise(half)))
    sides = sides.withColumn("key", key)
    # One row a word length.
    lengths = sides.groupBy("shorter").agg(F.ceil(F.count("*") / 2 / CELL_WORDS).cast("int").alias("cells"))
    # At most one row for every group_words words.
    large = sides.groupBy("shorter", "reversed", "key").agg(F.ceil(F.count("*") / group_words).cast("int").alias("tasks"))
    large = large.where("tasks > 1")
    dealt = sides.join(F.broadcast(lengths), "shorter").join(F.broadcast(large), ["shorter", "reversed", "key"], "left")
    tasks = F.coalesce("tasks", F.lit(1))
    dealt = dealt.select(
        "shorter", "reversed", "turned", "n",
        F.when(F.col("tasks").isNull(), F.pmod("key", "cells")).otherwise(F.col("key")).alias("cell"),
        F.col("tasks").isNotNull().alias("large"),
        F.pmod(F.xxhash64("turned"), tasks).alias("own"),
        F.explode(F.sequence(F.lit(0), tasks - 1)).alias("task"),
    ).withColumn("sought", F.col("own") == F.col("task")).drop("own")
    found = dealt.groupBy("shorter", "reversed", "large", "cell", "task").applyInArrow(
        _near_words, "word string, n_near long, form_n long, form string"
    )
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """Follows each word's form to the last one: ``word, root``.

    Every round doubles the steps taken. Counts grow at each step, so there are few.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", "root", "next"), "spelling-roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, dominance: int = 10) -> DataFrame:
    """Leads each word of ``docs.text`` back to the spelling it is probably a variant of.

    Words are :func:`words_of` all texts with at least ``min_length`` letters and ``min_count``
    occurrences ``n``. A word's ``form`` is its most frequent near word (one letter inserted, deleted
    or replaced) if that is ``dominance`` times as frequent, else null; ``root`` is the last form of
    the chain that starts there, or the word itself. Also returns ``n_near``, the number of near
    words, and ``form_n``, the form's count. Null and empty texts have no words; an empty table gives
    an empty result; repeated rows count again.
    """
    if dominance < 2:
        raise ValueError("forms must be more frequent than their variants")
    counts = stored(word_counts(docs, min_length, min_count), "spelling-words")
    joined = counts.join(near_words(counts), "word", "left")
    leads = F.col("form_n") >= dominance * F.col("n")
    words = stored(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("form")).alias("form"), F.when(leads, F.col("form_n")).alias("form_n"),
    ), "spelling-forms")
    rooted = words.join(_with_roots(words.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
