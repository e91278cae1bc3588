import os
import random

import pytest
from tokenizers import Tokenizer

from callweave.llm import bpe


@pytest.fixture(scope="module")
def both():
    return bpe.Bpe(bpe.read_vocabulary()), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _texts():
    """Made-up texts: random letters, repeated letters, special tokens, white space, all of Unicode."""
    r = random.Random(4)
    letters = "abcdefghij klmnopqrstuvwxyz  \n\t'.,0123456789éñ漢字🙂ABC"
    return ["", "a", "aaaaaaaaaaaaaaaaa" * 9, "it's we'll I'M", "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>",
            "  \n\n  x  ", "=-" * 300, *("".join(r.choices(letters, k=200)) for _ in range(300)),
            "".join(chr(r.randint(1, 0xD7FF)) for _ in range(5000))]


def test_ids_and_decoded_texts_match_the_merge_order(both):
    ours, theirs = both
    for text in _texts():
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids
        assert ours.decode(ids) == theirs.decode(ids, skip_special_tokens=False) == text


def test_part_of_a_character_decodes_to_a_mark(both):
    ours, theirs = both
    ids = ours.encode("漢")[:1]
    assert ours.decode(ids) == theirs.decode(ids)


def test_documents_keep_their_other_columns(make_docs, odd_rows, both):
    docs = make_docs(odd_rows)
    got = bpe.encode_documents(docs, bpe.read_vocabulary())
    assert got.columns == [*(c for c in docs.columns if c != "text"), "token_ids"]
    rows = {r["doc_id"]: r["token_ids"] for r in got.collect()}
    assert {i: both[0].decode(ids) for i, ids in rows.items()} == {i: t or "" for i, t in odd_rows}
    assert bpe.encode_documents(docs.limit(0), bpe.read_vocabulary()).count() == 0
