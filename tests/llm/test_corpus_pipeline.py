import os

import corpus_pipeline
from callweave.llm import bpe


def test_stages_keep_the_columns_and_take_effect(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokens = corpus_pipeline.run(spark, data_dir)
    folder = os.path.dirname(os.path.dirname(tokens.inputFiles()[0]))
    results = [spark.read.parquet(f"{folder}/stage-{i}") for i in range(1, len(corpus_pipeline.STAGES) + 1)]
    assert all(r.dtypes == docs.dtypes for r in results[:-1])
    good, single, cut, mixed, encoded = results
    assert good.count() < docs.count() and single.count() < good.count() == good.distinct().count()
    assert cut.count() == single.count() and cut.exceptAll(single).count() > 0
    assert mixed.count() > mixed.distinct().count()
    texts = {r["doc_id"]: r["text"] or "" for r in mixed.collect()}
    decode = bpe.Bpe(bpe.read_vocabulary()).decode
    assert encoded.count() == mixed.count()
    assert all(decode(r["token_ids"]) == texts[r["doc_id"]] for r in encoded.collect())


def test_stages_take_empty_tables(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    none = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    assert all(stage(spark, none, data_dir).count() == 0 for _, stage in corpus_pipeline.STAGES)
