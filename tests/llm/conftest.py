import pytest

from ebbline.llm.queries import WORD_TOKENIZER, tokenizer_file


@pytest.fixture(autouse=True)
def few_partitions(configured):
    configured({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_file(WORD_TOKENIZER)
