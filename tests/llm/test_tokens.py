"""Token ids of cached words against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa

from lapidary.llm.packing import TOKENIZER_FILE
from lapidary.llm.tokens import WordCachedEncoder

# Made up for the test: letters, marks, signs and special tokens that meet in odd ways.
PARTS = ["a", "B", "s", "'", "'s", ".", "#", "é", "é", "≠", "1", "٣", "<|endoftext|>", "<|startoftext|>", "<",
         "|", ">", " ", "\n", " ", "　", "日", "🙂", "İ", "Σ", "_", "-", "'LL", "re"]


def test_same_ids_as_the_library():
    encoder, rng = WordCachedEncoder(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)), random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(5000)]
    found = []
    for ids, counts in encoder.encode(pa.array(texts), 1):
        found += [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [[*e.ids, 1] for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
