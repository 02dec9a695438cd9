import pytest
from tokenizers import Tokenizer

from barograph.llm.tokenizer import ByteLevelTokenizer
from barograph.llm.vocabularies import BYTE_LEVEL_BPE, resolve_vocabulary_path


@pytest.fixture(scope="session")
def tokenizer():
    return ByteLevelTokenizer()


@pytest.fixture(scope="session")
def plain_tokenizer():
    return Tokenizer.from_file(str(resolve_vocabulary_path(None, BYTE_LEVEL_BPE)))
