from collections.abc import Callable

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.udf import UserDefinedFunction
from tokenizers import Tokenizer

from aidlens.llm.queries import TOKENIZER
from aidlens.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenize() -> Callable[[str | None], list[int]]:
    """Return a reference function that encodes a whole text to token ids by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def no_python_tasks(monkeypatch):
    """Fail the test if it creates any kind of Python UDF or accesses ``DataFrame.rdd``."""

    def fail_test(*_, **__):
        pytest.fail("Only DataFrame functions may be used here")

    monkeypatch.setattr(UserDefinedFunction, "__init__", fail_test)
    monkeypatch.setattr(DataFrame, "rdd", property(fail_test))
