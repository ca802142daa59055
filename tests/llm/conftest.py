import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from bonusbook.llm.common.tokenizer import DEFAULT_FILE, SharedTokenizer


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@pytest.fixture(scope="session")
def tokenizer(spark) -> SharedTokenizer:
    return SharedTokenizer.load(spark)


@pytest.fixture(scope="session")
def library_ids(tokenizer_file):
    """A reference encoder that tokenizes a whole text directly with the tokenizers library."""
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
