"""Scores documents for toxicity from sentence scores that are learnt from document labels.

A document is toxic if any of its sentences is. With sentence probabilities ``p``, its own is the
noisy-or ``1 - product(1 - p)``. Fitting that to document labels teaches the sentence model which
sentences offend, though no sentence was ever labelled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcast.llm.storage import stored
from quillcast.session import ship_package

#: Labelled documents of each class that the model is fitted to, and the characters of all their texts together.
SAMPLE_ROWS, SAMPLE_CHARS = 2_500, 30_000_000

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")
_KNOWN_WORDS = 500_000


def _features(word: str) -> tuple[str, ...]:
    """A word, and its beginnings, which it shares with other forms of the same stem."""
    return (word, *(word[:n] + "*" for n in (4, 5) if len(word) > n))


@dataclass
class SentenceModel:
    """Log-odds that a sentence offends: ``bias`` and the weights of its words' features."""

    bias: float
    weights: dict[str, float]
    _words: dict[str, float] = field(default_factory=dict, repr=False)

    def _word(self, word: str) -> float:
        if len(self._words) > _KNOWN_WORDS:
            self._words.clear()
        value = self._words[word] = sum(self.weights.get(f, 0.0) for f in _features(word))
        return value

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """A text's score from 0 to 1, and the sentences (start, end, score) that offend more likely than not.

        A sentence counts by how far it is above one without any telling word. Otherwise harmless
        sentences would add up, and every very long text would be toxic.
        """
        known, log_clean, found = self._words, 0.0, []
        level = 1 / (1 + math.exp(-self.bias))
        for m in _SENTENCE.finditer(text or ""):
            odds = 0.0
            for word in _WORD.findall(m[0].lower()):
                value = known.get(word)
                odds += self._word(word) if value is None else value
            if odds <= 0.0:
                continue
            p = 1 / (1 + math.exp(-odds - self.bias))
            log_clean += math.log1p(level - min(p, 1 - 1e-12))
            if p > 0.5:
                found.append((*m.span(), p))
        return -math.expm1(log_clean), found


def fit_sentences(texts: Sequence[str], toxic: Sequence[int], steps: int = 300, sparsity: float = 6e-4, hidden: float = 0.5) -> SentenceModel:
    """Fits the sentence model to labelled documents, with most weights driven to zero.

    Each step hides a random share of the vocabulary. Otherwise the most frequent offending words
    would explain most toxic documents, and the rest would never be learnt. The last third of the
    steps hides nothing and moves only the weights that are left, to set the level of the scores.
    """
    documents, sentences, words = [], [], []
    ids: dict[str, int] = {}
    for d, text in enumerate(texts):
        for sentence in _SENTENCE.findall(text.lower()):
            if found := _WORD.findall(sentence):
                words += [ids.setdefault(w, len(ids)) for w in found]
                sentences += [len(documents)] * len(found)
                documents.append(d)
    seen = Counter(f for w in ids for f in set(_features(w)))
    uses = Counter()
    for w, n in zip(ids, np.bincount(words, minlength=len(ids)), strict=True):
        uses.update(dict.fromkeys(_features(w), int(n)))
    names = [f for f in seen if uses[f] >= 3]
    place = {f: i for i, f in enumerate(names)}
    # Each word has up to three features; the last place stands for none.
    of_word = np.full((len(ids), 3), len(names))
    for w, i in ids.items():
        for k, f in enumerate(_features(w)):
            of_word[i, k] = place.get(f, len(names))
    words, sentences, documents = np.array(words, int), np.array(sentences, int), np.array(documents, int)
    y = np.asarray(toxic, float)
    # Both classes weigh the same, whatever the sample holds.
    share = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    weights, bias = np.zeros(len(names) + 1), -4.0
    slow, fast, step_b = np.zeros_like(weights), np.zeros_like(weights), [0.0, 0.0]
    draw = np.random.default_rng(0)
    for t in range(1, steps + 1):
        final = 3 * t > 2 * steps
        shown = final | (draw.random(len(ids)) >= hidden)
        odds = bias + np.bincount(sentences, (weights[of_word].sum(axis=1) * shown)[words], len(documents))
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        clean = np.bincount(documents, np.log1p(-np.minimum(p, 1 - 1e-12)), len(y))
        pull = np.where(y == 1, np.exp(clean) / np.maximum(-np.expm1(clean), 1e-6), -1.0) * share
        slope = p * pull[documents]
        by_word = np.bincount(words, slope[sentences], len(ids)) * shown
        g = np.bincount(of_word.ravel(), np.repeat(by_word, 3), len(weights))
        slow, fast = 0.9 * slow + 0.1 * g, 0.99 * fast + 0.01 * g * g
        rate = 0.2 / (np.sqrt(fast / (1 - 0.99**t)) + 1e-5)
        weights += rate * slow / (1 - 0.9**t) * ((weights != 0) | (not final))
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparsity * (not final), 0)
        weights[-1] = 0.0
        step_b = [0.9 * step_b[0] + 0.1 * slope.sum(), 0.99 * step_b[1] + 0.01 * slope.sum() ** 2]
        bias += 0.1 * step_b[0] / (1 - 0.9**t) / (np.sqrt(step_b[1] / (1 - 0.99**t)) + 1e-5)
    return SentenceModel(float(bias), {f: float(w) for f, w in zip(names, weights, strict=False) if w})


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_chars: int = SAMPLE_CHARS
) -> SentenceModel:
    """Fits a model to the texts of ``docs`` and the column ``toxic`` (1 or 0) of ``labels``, by ``doc_id``.

    It takes up to ``sample_rows`` labels of each class, chosen by a hash of the id. If their texts have
    over ``sample_chars`` characters together, it leaves out the longest, as few as it can. Null ids, texts and labels take no part. Without a
    toxic document every score is near 0.
    """
    known = labels.where("doc_id is not null").select("doc_id", "toxic")
    picked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for c in (0, 1)]
    # Two samples of ids at most are broadcast, so no text moves but those that are fitted.
    texts = docs.where("text != ''").select("doc_id", "text")
    sample = texts.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    sample = stored(sample.select("text", "toxic", F.length("text").alias("chars")), "labelled-texts")
    longest, room = 0, sample_chars
    for length in sample.groupBy("chars").agg(F.sum("chars").alias("total")).orderBy("chars").collect():
        room -= length["total"]
        if room < 0:
            break
        longest = length["chars"]
    rows = sample.where(F.col("chars") <= longest).select("text", "toxic").collect()
    if not any(r["toxic"] for r in rows):
        return SentenceModel(-30.0, {})
    rows.sort()
    return fit_sentences([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Adds ``toxicity``: ``score`` from 0 to 1 and ``sentences`` (start, end, score) that offend.

    Positions are in code points, end exclusive. Null and empty texts score 0. A column named
    ``toxicity`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights))

    @F.pandas_udf("struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = SentenceModel(*shared.value)
        for texts in batches:
            scored = [own.score(t) for t in texts]
            spans = [[{"start": a, "end": b, "score": s} for a, b, s in found] for _, found in scored]
            yield pd.DataFrame({"score": [s for s, _ in scored], "sentences": pd.Series(spans, dtype=object)})

    return docs.withColumn("toxicity", score("text"))
