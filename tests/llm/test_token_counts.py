"""Token counts after edits equal those of the edited text encoded as a whole."""

from __future__ import annotations

import os
import random

from clicklens.llm.packing import byte_bpe_encoder
from clicklens.llm.token_counts import TokenTree, _segments, recount_tokens


def test_edits_give_the_counts_of_a_whole_encoding():
    encode = byte_bpe_encoder(os.environ["TOKENIZER_DIR"])
    rng = random.Random(3)
    pieces = [" word", "  ", "\n", "é", "'s", " 12", "end.", "\t x", " ", "don't", ""]
    for _ in range(60):
        text = "".join(rng.choices(pieces, k=rng.randrange(0, 120)))
        leaves = _segments(text, 20)
        tree = TokenTree(leaves, [len(encode(t)) for t in leaves])
        for _ in range(6):
            start = rng.randrange(0, len(text) + 3)
            end = start + rng.randrange(0, 40)
            new = "".join(rng.choices(pieces, k=rng.randrange(0, 4)))
            tree.edit(start, end, new, lambda t: len(encode(t)))
            text = text[:start] + new + text[end:]
            assert "".join(tree.texts) == text
            assert tree.tokens[1] == len(encode(text)), repr(text)


def test_stored_trees_are_updated_and_odd_rows_counted(spark):
    text = "some words here " * 400
    schema = ("doc_id long, text string, tree array<struct<chars:int,tokens:int>>, "
              "edits array<struct<start:int,end:int,replacement:string>>, text_2 string")
    docs = spark.createDataFrame([(1, text, None, None, "x"), (2, None, None, None, "x"),
                                  (None, "", None, [(0, None, "new")], "x")], schema)
    first = recount_tokens(docs, os.environ["TOKENIZER_DIR"]).collect()
    encode = byte_bpe_encoder(os.environ["TOKENIZER_DIR"])
    counts = {r.doc_id: (r.n_before, r.n_tokens) for r in first}
    assert counts == {1: (len(encode(text)),) * 2, 2: (0, 0), None: (0, 1)}
    tree = next(r.tree for r in first if r.doc_id == 1)
    again = spark.createDataFrame([(1, text, tree, [(3000, 3005, "other")], "x")], schema)
    row = recount_tokens(again, os.environ["TOKENIZER_DIR"]).first()
    assert row.n_tokens == len(encode(text[:3000] + "other" + text[3005:]))
    assert row.encoded_chars < 1200
    assert recount_tokens(docs.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0
