"""The sums behind the themes, against values that are known or follow from each other."""

import math

import numpy as np
import pyarrow as pa

from postline.operators import theme_model as T


def test_special_functions():
    assert np.allclose(np.log(T.exp_digamma(np.array([0.05, 1, 50]))), [-20.4978449, -0.5772157, 3.9019896], atol=1e-6)
    assert np.allclose(T.trigamma(np.array([1, 0.5])), [math.pi ** 2 / 6, math.pi ** 2 / 2], atol=1e-6)


def test_every_text_is_worked_out_until_it_settles():
    dice = np.random.default_rng(3)
    texts = [dice.choice(50, size, replace=False).tolist() for size in [*dice.integers(0, 12, 300), 0, 40]]
    counts = [dice.integers(1, 4, len(words)).astype(float).tolist() for words in texts]
    features = pa.array([{"indices": w, "values": c} for w, c in zip(texts, counts, strict=True)],
                        pa.struct([("indices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))]))
    use, prior, seen = dice.gamma(0.3, 1, (50, 4)) + 0.01, np.array([0.1, 0.2, 0.3, 0.4]), []
    for rows, words, numbers in T._blocks(pa.record_batch({"features": features})):
        for row, shares in zip(rows, T.theme_shares(words, numbers, use, prior), strict=True):
            seen.append(row)
            theme, of, n = T.exp_digamma(shares), use[texts[row]], np.array(counts[row])
            again = prior + theme * ((n / (of @ theme)) @ of) if len(n) else prior
            assert np.abs(again - shares).mean() < 1e-3
            assert math.isclose(shares.sum(), 1 + n.sum(), rel_tol=1e-6)
    assert sorted(seen) == list(range(len(texts)))
