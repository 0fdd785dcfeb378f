"""Quality terms of texts without spaces."""

from __future__ import annotations

import numpy as np

from thermolog.llm.quality_votes import term_weights


def test_all_of_a_long_word_counts():
    # Made-up texts of one word each that differ only far behind its start.
    start = "短い文です。" * 40
    plain, noisy = (term_weights(start + end, {}) for end in ("静かな朝でした。" * 40, "A1!b2?" * 60))
    assert not np.allclose(plain, noisy)
