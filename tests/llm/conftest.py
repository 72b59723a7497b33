import os

import pytest
from tokenizers import Tokenizer

from tallyfold.llm.queries import VOCABULARY_FILE


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(f"{tokenizer_dir}/{VOCABULARY_FILE}")
