import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm.packing import byte_level_encoder, difference_partition, fit_windows, pack_documents, token_ids
from tests.llm.rows import ODD_TEXTS, documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
REFERENCE = Tokenizer.from_file(FILE)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_ids_equal_those_of_the_tokenizers_library(text):
    encoder = byte_level_encoder(FILE)
    ids = encoder.encode(text, allowed_special=encoder.special_tokens_set)
    assert ids == REFERENCE.encode(text, add_special_tokens=False).ids


def test_special_token_in_text_is_one_id():
    encoder = byte_level_encoder(FILE)
    text = "a<|endoftext|>b"
    assert encoder.encode(text, allowed_special=encoder.special_tokens_set) == REFERENCE.encode(text).ids


@pytest.mark.parametrize("text", [" " * 1_000_000 + "x", "\n " * 500_000, "a" * 1_000_000])
def test_very_long_runs_have_the_same_ids(text):
    assert token_ids(text, FILE).tolist() == REFERENCE.encode(text, add_special_tokens=False).ids


@given(st.lists(st.integers(1, 100), min_size=1, max_size=40), st.integers(1, 12))
def test_partition_holds_every_item_once(sizes, windows):
    groups = difference_partition(np.array(sizes), windows)
    assert len(groups) <= windows
    assert sorted(i for g in groups for i in g) == list(range(len(sizes)))


def test_partition_levels_opposing_imbalances():
    sizes = np.array([8, 7, 6, 5, 4])  # differencing two ways leaves 16 and 14
    assert sorted(int(sizes[g].sum()) for g in difference_partition(sizes, 2)) == [14, 16]


@given(st.lists(st.integers(1, 64), min_size=1, max_size=60))
def test_windows_never_exceed_capacity(sizes):
    sizes = np.array(sizes)
    assert all(sizes[g].sum() <= 64 for g in fit_windows(sizes, 64))


@pytest.mark.parametrize("texts", [ODD_TEXTS, ODD_TEXTS + [prose(i, 300) for i in range(200)], []])
def test_every_token_is_packed_once(spark, texts):
    rows = pack_documents(documents(spark, texts), FILE).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(pieces) == list(range(len(texts)))
    for doc, own in pieces.items():
        own.sort(key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.tokens for r in own), "<u4").tolist()
        assert ids == REFERENCE.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 1024
    if len(texts) > 100:
        assert sum(r.length for r in rows) > 0.97 * 1024 * len(sequences)
