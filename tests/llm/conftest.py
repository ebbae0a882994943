import os

import pyarrow.parquet as pq
import pytest

from offermill.llm.tokens import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the vocabulary files")
    return load_vocabulary()


@pytest.fixture(scope="session")
def sample_texts(sample):
    """Return the sample documents as (doc_id, text) tuples."""
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]
