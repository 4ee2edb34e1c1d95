import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with columns that clash with names the operators use."""

    def make(texts):
        rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "x", 7) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, words string, size int"
        )

    return make
