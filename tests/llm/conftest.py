import os

import pytest

from forgepulse.llm.token_files import default_tokenizer


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizers")
    return default_tokenizer()
