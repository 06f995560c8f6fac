"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from tideline.llm.spelling import spelling_variants, vocabulary, words_of


def _near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def _expected(counts):
    near = {a: [b for b in counts if _near(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        if best is not None and counts[best] >= 10 * counts[word]:
            form[word] = best
    rows = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows[word] = (form.get(word), root, n, len(near[word]), counts.get(form.get(word)))
    return rows


@pytest.mark.parametrize("shard_words", [20, 100_000])
def test_same_as_all_pairs(spark, shard_words):
    # made-up words: few letters, so runs of one letter and crowded halves are common; one very long pair
    rng = random.Random(11)
    words = {"".join(rng.choice("aabé") for _ in range(rng.randint(2, 9))) for _ in range(300)}
    counts = {w: rng.choice([2, 3, 25, 400, 9000]) for w in sorted(words)} | {"tide" * 5000: 50, "tide" * 5000 + "s": 2, "\U0001f30aab": 2}
    rows = spark.createDataFrame([(w, n, "x") for w, n in [*counts.items(), (None, 3)]], "word string, n int, near string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(rows, shard_words).collect()}
    assert found == _expected(counts)


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Étoffes ABCDEFG_abcdefg x2 short"), (2, None), (3, ""), (4, "abcdefghi\nabcdefg")],
                                 "doc_id long, text string")
    assert sorted(tuple(r) for r in words_of(docs).collect()) == [
        (1, "abcdefg"), (1, "abcdefg"), (1, "Étoffes"), (4, "abcdefg"), (4, "abcdefghi")]
    assert [tuple(r) for r in vocabulary(words_of(docs)).collect()] == [("abcdefg", 3)]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
