"""Sampled segmentations against a list of all that the vocabulary allows."""

import math

import pytest
import sentencepiece
from corpus import frame

from refrain.llm.pieces import model_path, sample_pieces


def every_segmentation(text, model):
    """All ways to write a text, with its opening space, in pieces of the vocabulary; no character here is unknown."""
    if not text:
        return [()]
    found = []
    for size in range(1, min(16, len(text)) + 1):
        i = model.piece_to_id(text[:size])
        if i != model.unk_id() and not model.is_control(i) and not model.is_byte(i):
            found += [(i, *rest) for rest in every_segmentation(text[size:], model)]
    return found


@pytest.mark.parametrize("text", ["a    b", "    ", " is", "on  it "])
def test_all_segmentations_are_found_with_their_chances(spark, text):
    model = sentencepiece.SentencePieceProcessor(model_file=model_path())
    wanted = every_segmentation(("▁" + text).replace(" ", "▁"), model)
    weight = {ids: math.prod(1 / (2 - model.get_score(i)) for i in ids) for ids in wanted}
    rows = [(1, text, None, None, "x", 7, "y")]
    found = sample_pieces(frame(spark, rows), samples=len(wanted) + 3, decoded=True).collect()
    assert sorted(tuple(r.pieces) for r in found) == sorted(wanted)
    assert {r.decoded for r in found} == {text}
    for r in found:
        assert math.isclose(math.exp(r.log_prob), weight[tuple(r.pieces)] / sum(weight.values()), rel_tol=1e-6)
