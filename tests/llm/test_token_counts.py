import os
import random

import sentencepiece

from callweave.llm import token_counts


def test_counts_match_the_tokenizer(make_docs, odd_rows, monkeypatch):
    """Made-up texts from characters at which pieces begin or end."""
    r = random.Random(4)
    parts = list("ab \n\t▁é漢🙂.\0\x01　é7") + ["▁ ", " ▁", "   ", "<s>", "</s>", "<unk>", "<0x0A>", "\r\n", "word", "Straße"]
    rows = odd_rows + [(100 + i, "".join(r.choices(parts, k=r.randint(0, 40)))) for i in range(3000)]
    model = token_counts.read_model()
    truth = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = {i: len(truth.encode(t or "")) for i, t in rows}
    docs = make_docs(rows).repartition(5)
    for sample_rows in (token_counts.SAMPLE_ROWS, 0):  # without a table, all pieces are encoded
        monkeypatch.setattr(token_counts, "SAMPLE_ROWS", sample_rows)
        counted = token_counts.count_tokens(docs, model)
        assert counted.columns == [*docs.columns, "n_tokens"]
        assert {r["doc_id"]: r["n_tokens"] for r in counted.collect()} == expected
    assert token_counts.count_tokens(docs.limit(0), model).count() == 0


def test_query_flags_long_documents(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    truth = sentencepiece.SentencePieceProcessor(model_proto=token_counts.read_model())
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    got = {r["doc_id"]: tuple(r)[1:] for r in token_counts.document_token_counts(spark, data_dir).collect()}
    assert got == {i: (len(t.encode()), n := len(truth.encode(t)), n > 4096) for i, t in texts.items()}
