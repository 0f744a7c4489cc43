import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A small table that the tests build: copies, near copies, odd texts and extra columns."""

    def build(rows, schema="doc_id bigint, text string"):
        return spark.createDataFrame(rows, schema)

    return build


@pytest.fixture(scope="session")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
