import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Build a small documents table from (doc_id, text) rows, with columns that clash with internal names."""
    def build(rows):
        return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, n_bytes long")

    return build
