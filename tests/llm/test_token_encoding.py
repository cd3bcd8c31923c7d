"""Encoding pieces of words gives the ids of the whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from agora.llm.token_shards import Encoder, pack, unpack
from agora.llm.word_arrays import Texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SIGNS = "aAbZzéÉñ'sStTdDrReEvVlLmM0159.,!…-≠́İK½ſ世界‍ \n\t\x01\x7f"


def assert_whole_text_ids(texts):
    ids, sizes = Encoder(PATH, words_apart=True).encode(Texts(pa.array(texts, pa.string())), 2)
    got = [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert got == [e.ids + [2] for e in Tokenizer.from_file(PATH).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_any_mix_of_letters_and_signs():
    draw = random.Random(9)
    assert_whole_text_ids(["".join(draw.choice(SIGNS) for _ in range(draw.randrange(60))) for _ in range(5000)] + [None, "", "x" * 50_000])


def test_names_of_added_tokens_count_as_written():
    assert_whole_text_ids(["a<|endoftext|>b Word.", "<|ENDOFTEXT|> Word."])
    assert_whole_text_ids(["<|ENDOFTEXT|> Word."])


@pytest.mark.parametrize("bits", [1, 8, 15, 16, 17, 32])
def test_any_ids_of_a_block_can_be_read_alone(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 1000, dtype=np.uint32)
    assert all((unpack(pack(ids, bits), bits, a, b) == ids[a:b]).all() for a, b in [(0, 1000), (3, 4), (7, 501), (999, 1000)])
