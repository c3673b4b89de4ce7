"""Embedding models, projections, upload search and head training."""

from __future__ import annotations

import numpy as np
from vitrine.operators import training as TR


def test_weight_layout_round_trip():
    w = np.arange(12, dtype=np.float64).reshape(3, 4)
    b = np.array([1.0, 2.0, 3.0])
    w2, b2 = TR.unpack_weights(TR.pack_weights(w, b), 4, 3)
    assert np.array_equal(w, w2) and np.array_equal(b, b2)
