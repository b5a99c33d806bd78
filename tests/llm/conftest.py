import pytest
from tokenizers import Tokenizer

from tickloom.llm.queries import WORD_TOKENIZER
from tickloom.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer():
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def plain_ids(tokenizer):
    """Return a reference encoder that maps a full text to token ids using the ``tokenizers`` library directly."""
    reference_tokenizer = Tokenizer.from_file(tokenizer)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
