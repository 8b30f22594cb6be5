import pytest

from casemill.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from casemill.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import write_corpus
from tests.support import read_table_rows


@pytest.fixture(scope="session")
def byte_vocabulary() -> str:
    return resolve_tokenizer_path(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return resolve_tokenizer_path(WORD_VOCABULARY)


@pytest.fixture(params=[BYTE_VOCABULARY, WORD_VOCABULARY])
def vocabulary(request) -> str:
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
