"""Small tables with awkward rows, shared by the tests. All texts are made up."""

import os

import pytest

from etlkit.llm.common import Stages

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def stages(spark):
    return Stages(spark, "llm-tests")


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (doc_id, text) or longer rows."""
    def build(rows, schema=DOCS):
        width = schema.count(",") + 1
        return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], schema)
    return build


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
