import random
from collections import Counter

import numpy as np
import pytest

from meterline.llm.suffix_sort import joined, repeated_windows, suffix_array, words_at


@pytest.mark.parametrize("alphabet", ["ab", "a", "abcdefgh\x00\n", "aé漢"])
def test_order_and_windows(alphabet):
    rng = random.Random(alphabet)
    for _ in range(60):
        texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))).encode() for _ in range(rng.randint(1, 6))]
        texts += [rng.choice(texts)[5:]]
        block, _ = joined(texts)
        order = suffix_array(block, words_at(block), depth=16)
        assert sorted(order) == list(range(len(block)))
        heads = [bytes(block[i : i + 16]).ljust(16, b"\0") for i in order]
        assert heads == sorted(heads)
        count = Counter(t[i : i + 12] for t in texts for i in range(len(t) - 11))
        got = repeated_windows(texts, 12)
        for text, repeated in zip(texts, got, strict=True):
            assert repeated.tolist() == [count[text[i : i + 12]] > 1 for i in range(max(0, len(text) - 11))]


def test_long_runs_of_one_byte():
    assert np.all(repeated_windows([b"a" * 20_000], 200)[0])
    assert repeated_windows([], 200) == []
