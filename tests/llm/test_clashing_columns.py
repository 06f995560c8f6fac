"""Filters over documents keep every column, even those named like helper columns."""

from pyspark.sql import functions as F

from tideline.llm import decontamination, mixing, near_dedup

NAMES = ["_items", "_spans", "_n_words", "spans", "_mix_source", "_mix_copy", "_mix_whole", "_dropped_id", "_suspect", "_suspect_bucket",
         "bucket"]


def test_clashing_columns_pass_through(spark):
    # made-up texts: 0 and 1 are copies, 2 repeats the benchmark
    texts = ["one two three four five six seven", "one two three four five six seven", "a b c d e f g h i j k", "some other words"]
    docs = spark.createDataFrame([(i, text, "web") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    docs = docs.select("*", *[F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in NAMES])
    benchmark = spark.createDataFrame([("q", "a b c d e f g h i j")], "item_id string, text string")
    for kept, ids in ((near_dedup.without_near_duplicates(docs), {0, 2, 3}), (decontamination.clean_documents(docs, benchmark), {0, 1, 3}),
                      (mixing.mixed_documents(docs), {0, 1, 2, 3})):
        rows = kept.collect()
        assert kept.columns == docs.columns and {r.doc_id for r in rows} == ids
        assert all(tuple(r)[3:] == tuple(f"{name}{r.doc_id}" for name in NAMES) for r in rows)
