"""Spelling variants: words that differ by one character, found with FM-indexes.

One edit leaves either half of a word intact.  So words meet in shards by their
halves, and each shard is searched as two FM-indexes, one of its words and one
of them reversed: the intact half is matched exactly from the word's own end,
then the other half with one error.  Matches are intervals of suffix ranks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.batches import saved

WORD = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 7
LEAST_COUNT = 2
FORM_FACTOR = 10       # a spelling is a variant of one that is this many times as frequent
SHARD_WORDS = 100_000  # in one pair of indexes, some 100 MB


def words_of(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``doc_id, word``: every run of at least ``least_length`` letters of ``docs(doc_id, text)``, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(WORD.replace("+", f"{{{least_length},}}")), F.lit(0))
    run = F.col("word")
    return docs.select("doc_id", F.explode(runs).alias("word")).select(
        "doc_id", F.translate(run, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word"))


def vocabulary(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: how often each long enough word of ``words(word)`` occurs, without the rare ones."""
    return words.where(F.char_length("word") >= least_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def _delimited(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words as numbers above 0, a 0 after each word, and where those zeros are."""
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    text = np.zeros(len(words) + sum(map(len, words)), np.int64)
    letters = np.ones(len(text), bool)
    letters[ends] = False
    text[letters] = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64) + 1
    return text, ends


class Index:
    """FM-index of words, each closed by a delimiter of its own; searched from the words' ends."""

    def __init__(self, words: list[str]) -> None:
        text, ends = _delimited(words)
        sizes = np.diff(ends, prepend=-1)
        size = self.size = len(text)
        # rank suffixes by doubled prefixes; delimiters differ, so no comparison runs into the next word
        rank, reach = text + len(words), 1
        rank[ends] = np.arange(len(words))
        while True:
            after = np.concatenate((rank[reach:], np.zeros(min(reach, size), np.int64)))
            key = rank * (rank.max() + 1) + after
            order = np.argsort(key, kind="stable")
            new = np.concatenate(([0], np.cumsum(np.diff(key[order]) > 0)))
            rank[order] = new
            if new[-1] == size - 1:
                break
            reach *= 2
        self.before = text[order - 1]  # the Burrows-Wheeler transform; the last delimiter precedes the first word
        self.place = np.argsort(self.before, kind="stable")
        self.steps = self.before[self.place] * size + self.place
        self.word = np.repeat(np.arange(len(words)), sizes)[order]
        self.words = len(words)

    def extended(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranks of what ``letter`` followed by each interval's string begins."""
        return (np.searchsorted(self.steps, letter * self.size + low), np.searchsorted(self.steps, letter * self.size + high))

    def whole_words(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The word that each interval's string is in full, or -1."""
        at = self.place[np.minimum(np.searchsorted(self.steps, low), self.size - 1)]
        return np.where((self.before[at] == 0) & (at >= low) & (at < high), self.word[at], -1)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every letter that precedes each interval's string: interval, letter, and its extended interval.

        Strings of one length have disjoint intervals, so equal ones are looked at once.
        """
        starts, first, which = np.unique(low, return_index=True, return_inverse=True)
        counts = high[first] - starts
        owner = np.repeat(np.arange(len(starts)), counts)
        at = np.arange(len(owner)) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        keys, spread = np.unique(owner * (1 << 22) + self.before[at], return_counts=True)
        owner, letter = keys >> 22, keys & ((1 << 22) - 1)
        owner, letter = owner[letter > 0], letter[letter > 0]
        begin = np.searchsorted(owner, np.arange(len(starts) + 1))
        fan = (begin[1:] - begin[:-1])[which]
        query = np.repeat(np.arange(len(low)), fan)
        pick = np.arange(len(query)) + np.repeat(begin[which] - np.cumsum(fan) + fan, fan)
        return query, letter[pick], *self.extended(letter[pick], starts[owner[pick]], high[first][owner[pick]])


def one_error(index: Index, words: list[str], intact: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and an indexed word that has one of its letters replaced or lacks it.

    The last ``intact`` letters of each query must match; the error is among
    the ``free`` letters before them.
    """
    text, ends = _delimited(words)
    last, sizes = ends - 1, np.diff(ends, prepend=-1) - 1
    query = np.arange(len(words))
    low, high = np.zeros(len(words), np.int64), np.full(len(words), index.words)
    none = np.zeros(0, np.int64)
    wrong, wrong_low, wrong_high = none, none, none  # matches that have had their error
    found = []
    for at in range(sizes.max(initial=-1) + 1):
        done = sizes[wrong] == at
        match = index.whole_words(wrong_low[done], wrong_high[done])
        found.append((wrong[done][match >= 0], match[match >= 0]))
        wrong, wrong_low, wrong_high = wrong[~done], wrong_low[~done], wrong_high[~done]
        wrong_low, wrong_high = index.extended(text[last[wrong] - at], wrong_low, wrong_high)

        live = (sizes[query] > at) & (low < high)
        query, low, high = query[live], low[live], high[live]
        open_ = (at >= intact[query]) & (at < intact[query] + free[query])
        own, letter, to_low, to_high = index.branches(low[open_], high[open_])
        other = letter != text[last[query[open_][own]] - at]
        wrong = np.concatenate((wrong, query[open_], query[open_][own][other]))
        wrong_low = np.concatenate((wrong_low, low[open_], to_low[other]))
        wrong_high = np.concatenate((wrong_high, high[open_], to_high[other]))
        some = wrong_low < wrong_high
        wrong, wrong_low, wrong_high = wrong[some], wrong_low[some], wrong_high[some]
        low, high = index.extended(text[last[query] - at], low, high)
    return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (none, none)


def _halved(entries: DataFrame) -> DataFrame:
    """Entries with half of their free letters intact, either the first or the last of them."""
    free = F.col("size") - F.col("head") - F.col("tail")
    first = F.floor(free / 2).cast("int")
    parts = F.explode(F.array(F.struct((F.col("head") + first).alias("head"), "tail"),
                              F.struct("head", (F.col("tail") + free - first).alias("tail"))))
    return entries.select("word", "n", "size", parts.alias("part")).select("word", "n", "size", "part.head", "part.tail").withColumn(
        "key", F.xxhash64("size", "head", "tail", F.expr("left(word, head)"), F.expr("right(word, tail)")))


def _shards(words: DataFrame, shard_words: int) -> DataFrame:
    """``words(word, n)`` dealt to shards so that any two near ones meet in one.

    An entry stands for the queries of ``size`` letters that share the word's
    first ``head`` and last ``tail`` letters: those of its own length, and those
    longer by one.  Where too many words share them, half of the other letters
    must be intact as well.
    """
    size = F.char_length("word")
    entries = _halved(words.select("word", "n", F.explode(F.array(size, size + 1)).alias("size"),
                                   F.lit(0).alias("head"), F.lit(0).alias("tail")))
    ready = None
    while True:
        entries = saved(entries, "entries")
        # each of these keys has over shard_words entries, so they are few enough to send to all tasks
        large = entries.where("size - head - tail > 1").groupBy(F.col("key").alias("large")).agg(
            F.count(F.lit(1)).alias("of")).where(F.col("of") > shard_words).drop("of")
        met = entries.join(F.broadcast(large), F.col("key") == F.col("large"), "left")
        small = met.where("large is null").drop("large")
        ready = small if ready is None else ready.unionByName(small)
        entries = met.where("large is not null").drop("large")
        if large.isEmpty():
            break
        entries = _halved(entries)
    shards = max(1, -(-ready.count() // shard_words))
    return ready.withColumn("shard", F.pmod("key", F.lit(shards)))


def near_words(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``word, near, near_n``: for each of ``words(word, n)``, those that differ from it by one character."""
    def run(group: pa.Table) -> pa.Table:
        names, entry = np.unique(np.array(group.column("word").to_pylist(), object), return_inverse=True)
        count = np.zeros(len(names), np.int64)
        count[entry] = group.column("n").to_numpy()
        size, head, tail = (group.column(c).to_numpy().astype(np.int64) for c in ("size", "head", "tail"))
        asks = size == np.array([len(word) for word in names])[entry]
        pairs = []
        for backward in (False, True):
            mine = np.flatnonzero(asks & ((head > tail) == backward))
            if len(mine):
                turned = [word[::-1] if backward else word for word in names]
                intact = head if backward else tail
                query, match = one_error(Index(turned), [turned[i] for i in entry[mine]], intact[mine],
                                         (size - head - tail)[mine])
                pairs.append(entry[mine][query] * len(names) + match)
        pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
        one, other = pairs // max(1, len(names)), pairs % max(1, len(names))
        longer = np.array([len(names[a]) > len(names[b]) for a, b in zip(one, other, strict=True)], bool)
        one, other = np.concatenate((one, other[longer])), np.concatenate((other, one[longer]))
        return pa.table({"word": pa.array(names[one], pa.string()), "near": pa.array(names[other], pa.string()),
                         "near_n": count[other]})

    # a pair can meet in several shards, as an edit within a run of one letter has no single place
    return _shards(words, shard_words).groupBy("shard").applyInArrow(
        run, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last of the forms that each of ``forms(word, form)`` leads to.

    Each round doubles the steps taken.  Forms grow at least by ``FORM_FACTOR``
    from step to step, so there are no cycles and a few rounds do.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        up = roots.select(F.col("word").alias("of"), F.col("root").alias("next"))
        moved = saved(roots.join(up, F.col("root") == F.col("of"), "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                                  F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Group the words of ``words(word, n)``, as ``vocabulary`` returns them, by spelling.

    Two words are near if one inserted, deleted or replaced character makes one
    the other.  A word's ``form`` is its most frequent near word (ties: the
    first in code-point order) if that is at least ``FORM_FACTOR`` times as
    frequent; ``root`` is where following the forms ends, the word itself if it
    has none.  Returns ``word, form, root, n, n_near, form_n``, one row per
    word.  Each word must be there once; null and one-letter ones are left
    out, words may be of any length, and an empty table gives an empty one.
    """
    words = saved(words.where(F.char_length("word") > 1).select("word", F.col("n").cast("long").alias("n")), "words")
    near = near_words(words, shard_words).groupBy(F.col("word").alias("of")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    likely = -F.col("best.order") >= FORM_FACTOR * F.col("n")
    found = saved(words.join(near, F.col("word") == F.col("of"), "left").select(
        "word", F.when(likely, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(likely, -F.col("best.order")).alias("form_n")), "forms")
    roots = _roots(found.where("form is not null")).select(F.col("word").alias("of"), "root")
    return found.join(roots, F.col("word") == F.col("of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
