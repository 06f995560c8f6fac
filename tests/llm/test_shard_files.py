"""Token shards on disk: complete before the first row is pulled, whatever the number of tasks."""

import os

import numpy as np
import pytest

from tideline.llm import packing


@pytest.mark.parametrize("tasks", [1, 3, 10_000])
def test_all_shards_exist_and_hold_the_texts(spark, tmp_path, monkeypatch, tasks):
    monkeypatch.setattr(packing, "MOST_TASKS", tasks)
    texts = [f"Text {i}: " + "tide and moor " * (i % 40) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    folder = str(tmp_path / "shards")
    rows = packing.write_shards(docs, folder, tokens=64, shard_sequences=5)
    first = rows.take(1)
    shards = -(-rows.count() // 5)
    assert first and sorted(os.listdir(folder)) == [f"shard-{i:06d}.bin" for i in range(shards)]
    # texts run on over sequences, so compare how often each token id is there
    tokenizer = packing.tokenizer(packing._vocabulary_bytes(None))
    held = sum((len(tokenizer.encode(text)) // 2 + 1 for text in texts))
    found = [packing.read_sequence(folder, r.slot, 64, 5)[:r.n_tokens] for r in rows.collect()]
    assert sum(map(len, found)) == held
    counts = np.bincount(np.concatenate(found), minlength=1)
    want = np.bincount(np.concatenate([np.append(np.frombuffer(tokenizer.encode(text), np.uint16), packing.END_OF_TEXT) for text in texts]))
    assert (counts == want).all()
