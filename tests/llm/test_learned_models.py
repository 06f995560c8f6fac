"""Held-out behaviour of the models that learn from a sample of the texts."""

import random
import string

import pytest
from pyspark.sql import functions as F

from tideline.llm import language, secret_scan
from tideline.llm.batches import in_share


def test_samples_of_huge_tables_are_not_empty(spark):
    rows = 5 * 10**10
    ids = spark.range(200_000)
    share = 20_000 / rows
    assert ids.where(in_share(F.col("id"), 20_000, rows, 11)).count() <= 1
    # the same share of the hash range, counted where it can be seen: a hundred thousand times as many rows wanted
    assert ids.where(in_share(F.col("id"), 20_000 * 10**5, rows, 11)).count() == pytest.approx(200_000 * share * 10**5, rel=0.1)
    # and the threshold itself still leaves room for 20,000 rows of so many
    assert 20_000 * 2**64 // rows > 10**12
    assert ids.where(in_share(F.col("id"), 300_000, 200_000, 11)).count() == 200_000


@pytest.fixture(scope="module")
def randomness(spark, data_dir):
    return secret_scan.fit(secret_scan.labelled_tokens(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")))


def _reported(model, tokens):
    return sum(bool(model.spans(f"see {token} now", [])) for token in tokens) / len(tokens)


@pytest.mark.parametrize(("letters", "size"), [(string.ascii_letters + string.digits, 16), (string.ascii_letters, 16),
                                               (string.ascii_letters, 32), (string.ascii_lowercase + string.digits, 20)])
def test_random_strings_are_found(randomness, letters, size):
    # made-up keys
    rng = random.Random(size)
    assert _reported(randomness, ["".join(rng.choices(letters, k=size)) for _ in range(1000)]) > 0.98


def test_ordinary_names_are_left_alone(randomness):
    # made-up identifiers and paths, of words that the model was not given
    rng = random.Random(2)
    words = ("customer invoice branch payment refund warehouse shipment ledger tenant webhook thumbnail checkout "
             "coupon subscription inventory dashboard").split()
    ends = ["", "_v2", "2024", "/2023-11-05", "-1"]
    names = [rng.choice("_-/").join(rng.sample(words, 3)) + ends[i % 5] for i in range(2000)]
    assert _reported(randomness, names) < 0.01
    assert _reported(randomness, ["-" * 40, "=" * 16, "_" * 30]) == 0


def test_signs_are_no_language(spark):
    # made-up texts
    rows = [(i, "the tide and the moor", "en") for i in range(4)] + [(i, "der wind und das meer", "de") for i in range(4, 8)]
    texts = spark.createDataFrame([*rows, (8, "½ ² 12", None), (9, "das meer ½", None), (10, None, None)],
                                  "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify(texts, language.fit(texts)).collect()}
    assert (found[8], found[9], found[10], found[0]) == ("und", "de", "und", "en")
