from pathlib import Path

import pytest

from tests.conftest import folder_from_environment


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(folder_from_environment("TOKENIZER_DIR", "the vocabulary files"))
