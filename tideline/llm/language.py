"""Language identification: known words first, shorter and shorter character n-grams for the rest.

A word seen in training is scored by its log frequency in each language.  An
unseen word backs off to its longest character n-grams that training knows.
The tables hold all that the training texts teach; as those are bounded in
number, the tables travel with the tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.batches import bound_batches, in_share, pieces

TRAINING_TEXTS = 20_000  # labelled texts to learn from, chosen by a hash of the id
LONGEST_NGRAM = 4
UNKNOWN = "und"
RESULT = "doc_id long, lang_pred string, score double, n_words long"

_WORDS = re.compile(r"[^\W\d_]+")
_MEMORY = 400_000  # unseen words remembered at a time


def sampled(docs: DataFrame, rows: int, seed: int = 11) -> DataFrame:
    """About ``rows`` rows of ``docs``, chosen by a hash of ``doc_id``; all of a smaller table."""
    return docs.where(in_share(F.col("doc_id"), rows, docs.count(), seed))


@dataclass
class LanguageModel:
    """Log frequencies per language: one row of numbers for each known word and n-gram.

    Words and n-grams travel as Arrow columns; only tasks build the much larger
    dictionaries to look them up.
    """

    languages: list[str]
    known_words: pa.Array
    known_ngrams: pa.Array
    word_scores: np.ndarray
    ngram_scores: np.ndarray

    @cached_property
    def words(self) -> dict[str, int]:
        return {word: i for i, word in enumerate(self.known_words.to_pylist())}

    @cached_property
    def ngrams(self) -> dict[str, int]:
        return {ngram: i for i, ngram in enumerate(self.known_ngrams.to_pylist())}

    def unseen(self, word: str) -> list[int]:
        """The longest known n-grams of an unseen word; none if even its characters are unknown."""
        marked = f"<{word}>"
        for n in range(LONGEST_NGRAM, 0, -1):
            known = [self.ngrams[g] for i in range(len(marked) - n + 1) if (g := marked[i:i + n]) in self.ngrams]
            if known:
                return known
        return []

    def predict(self, text: str, memory: dict[str, list[int]]) -> tuple[str, float, int]:
        """Language, its probability and the number of words of one whole text.

        A known word counts with its own score, an unseen one with the mean
        score of its n-grams; all are looked up first and added up at once.
        """
        counts = Counter(_WORDS.findall(text.lower()))
        for word in [word for word in counts if not word.isalpha() and not any(map(str.isalpha, word))]:
            del counts[word]  # signs such as fractions and superscripts
        if not counts or not self.languages:
            return UNKNOWN, 0.0, sum(counts.values())
        known, weights, grams, shares = [], [], [], []
        for word, n in counts.items():
            at = self.words.get(word)
            if at is not None:
                known.append(at)
                weights.append(n)
                continue
            found = memory.get(word)
            if found is None:
                if len(memory) >= _MEMORY:
                    memory.clear()
                found = memory[word] = self.unseen(word)
            if found:
                grams += found
                shares += [n / len(found)] * len(found)
        total = np.zeros(len(self.languages))
        if known:
            total += np.asarray(weights) @ self.word_scores[known]
        if grams:
            total += np.asarray(shares) @ self.ngram_scores[grams]
        chances = np.exp(total - total.max())
        best = int(chances.argmax())
        return self.languages[best], float(chances[best] / chances.sum()), sum(counts.values())


def _score_table(table: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """The items of the first column, and centred smoothed log frequencies per language from the others."""
    items, *counts = table.columns
    counts = np.array([column.to_numpy() for column in counts], np.float32).T
    share = np.log((counts + 0.5) / (counts.sum(axis=0, dtype=float) + 0.5 * max(1, len(counts)))).astype(np.float32)
    return items.combine_chunks(), share - share.mean(axis=1, keepdims=True)


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from ``labelled(doc_id, text, lang)``; rows without text or language are ignored.

    Learns every word and n-gram of at most about ``TRAINING_TEXTS`` texts.
    """
    rows = sampled(labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang"),
                   TRAINING_TEXTS)
    words = rows.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("item"))
    words = words.groupBy("lang", "item").agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
        if not languages:
            return LanguageModel([], pa.array([], pa.string()), pa.array([], pa.string()), np.zeros((0, 0)), np.zeros((0, 0)))
        marked = F.concat(F.lit("<"), F.col("item"), F.lit(">"))
        grams = F.flatten(F.array(*[
            F.when(F.length(marked) >= n, F.transform(F.sequence(F.lit(1), F.length(marked) - n + 1),
                                                      lambda i, n=n: F.substring(marked, i, F.lit(n))))
            .otherwise(F.array().cast("array<string>")) for n in range(1, LONGEST_NGRAM + 1)]))
        ngrams = words.select("lang", "n", F.explode(grams).alias("item"))
        tables = []
        for counts in (words, ngrams):
            wide = counts.groupBy("item").agg(
                *[F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)])
            tables.append(_score_table(wide.toArrow()))
    finally:
        words.unpersist()
    (words, word_scores), (ngrams, ngram_scores) = tables
    return LanguageModel(languages, words, ngrams, word_scores, ngram_scores)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, n_words`` for every row of ``docs(doc_id, text)``.

    A text that is null or has no letter gets ``und`` with score 0.  A text
    whose words and characters are all unknown gets the first language with an
    even score.
    """
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory: dict[str, list[int]] = {}
        for batch in pieces(batches):
            found = [model.predict(text or "", memory) for text in batch.column("text").to_pylist()]
            columns = list(zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()),
                 pa.array(columns[2], pa.int64())], ["doc_id", "lang_pred", "score", "n_words"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, RESULT)
