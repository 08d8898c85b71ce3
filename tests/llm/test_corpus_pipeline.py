"""Stages of the corpus pipeline on small made-up documents."""

import numpy as np
import pytest

import corpus_pipeline
from tripcraft.llm.text import table


@pytest.fixture(scope="module")
def prose():
    rng = np.random.default_rng(5)
    return [" ".join("".join(rng.choice(list("abcdefghij"), 6)) for _ in range(40)) for _ in range(5)]


def test_one_row_of_each_group_stays(spark, prose):
    a, b, c, d, e = prose
    rows = [(1, a), (1, a), (2, a + " end"), (3, b), (3, c), (4, None), (4, None), (5, None),
            (None, d), (None, d), (None, b), (None, e), (6, e), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted(
        [(1, a), (3, b), (3, c), (4, None), (5, None), (None, d), (6, e), (None, None)], key=str)


def test_columns_named_like_the_operators_own_are_kept(spark, prose, scratch_dir):
    names = ["home", "kept", "n_bytes", "score", "n_removed", "n_spans", "row", "others", "component_id", "toxic"]
    docs = spark.createDataFrame([(i, t, *[f"{n} {i}" for n in names]) for i, t in enumerate(prose)],
                                 ["doc_id", "text", *names])
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = table(spark, scratch_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, scratch_dir)
        assert done.columns == docs.columns
        assert sorted(done.collect()) == sorted(docs.collect())
    assert corpus_pipeline.run(spark, scratch_dir).count() == len(prose)
