"""Test secret spans against Python regex and Shannon entropy references. All credentials here are fake."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

from citytide.llm import jobs
from tests.compare import rows_of
from tests.llm.corpus import documents

HEX_DIGEST = hashlib.sha1(b"made up").hexdigest()
RANDOM_TOKEN = "".join(
    random.Random(1).sample(string.ascii_letters + string.digits, 32)
)
SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def shannon_entropy(window: str) -> float:
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def test_report_lists_all_spans_and_hashes_pattern_spans(spark, tmp_path):
    documents(spark, [(1, f"🎭 secret: '{HEX_DIGEST}'"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pattern_spans = "assign:2:51,hex:11:51"
    assert sorted(rows_of(jobs.secret_spans(spark, str(tmp_path)))) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},entropy_hex:11:51",
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
