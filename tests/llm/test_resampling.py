"""Checksums of spans against zlib, and word runs of several lengths."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from starkeep.llm.resampling import buckets_of
from starkeep.llm.span_crc import crc_of_spans
from tests.llm.brute_force import lower


def test_span_checksums():
    draw = np.random.default_rng(5)
    codes = draw.integers(0, 256, 5000, dtype=np.uint8)
    starts = draw.integers(0, 4000, 300)
    ends = starts + draw.integers(1, 1000, 300)
    assert crc_of_spans(codes, starts, ends).tolist() == [crc32(codes[a:b].tobytes()) for a, b in zip(starts, ends)]


@pytest.mark.parametrize("most", [1, 2, 4])
def test_features_are_runs_of_words(most):
    texts = [None, "", "Ab c,d é7x", "word", "x" * 3000 + " Y", "", "a b", "ab"]
    expected = []
    for text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(words[i : i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]
        expected.append(sorted(crc32(run.encode()) % 1000 for run in runs))
    found: list[list[int]] = [[] for _ in texts]
    for first, _, features in buckets_of(pa.array(texts), most, 1000):
        for owners, buckets in features:
            for owner, bucket in zip(owners.tolist(), buckets.tolist()):
                found[first + owner].append(bucket)
    assert list(map(sorted, found)) == expected
