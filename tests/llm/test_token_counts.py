"""Token counts against the tokenizer's own encoding of whole texts."""

import os

import pytest
import sentencepiece
from corpus import documents, frame

from refrain.llm import token_counts

ODD = ["a    b", " a ", "  ", "a▁b ▁", "<s>x</s>", "a\x00b\n\n c", "ab" * 100_000, " " * 5000, "x " * 30_000, "日本語 テキスト"]


@pytest.mark.parametrize("frequent", [0, 40, 1 << 23])
def test_counts_equal_the_library(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_counts, "FREQUENT", frequent)  # fewer frequent parts send more through the join
    rows = [*documents(), *((1000 + i, text, None, None, "x", 7, "y") for i, text in enumerate(ODD))]
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL))
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(frame(spark, rows)).collect()}
    assert found == {r[0]: (len((r[1] or "").encode()), len(model.encode(r[1] or ""))) for r in rows}


def test_repeated_keys_and_no_rows(spark):
    rows = [(None, "one two", None, None, "x", 7, "y"), (None, "one", None, None, "x", 7, "y")]
    assert [tuple(r) for r in token_counts.count_tokens(frame(spark, rows)).collect()] == [(None, 10, 3)]
    assert token_counts.count_tokens(frame(spark, [])).count() == 0
