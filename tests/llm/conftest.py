import pytest
from tokenizers import Tokenizer

from ratewright.llm import queries
from tests.llm.corpus import make_edge_case_texts, create_documents_df


@pytest.fixture(scope="session")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that tokenizes a whole text at once and appends the end token."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)

    def encode(text: str | None) -> list[int]:
        return [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        ]

    return encode


@pytest.fixture(scope="session")
def awkward() -> dict[int, str | None]:
    return make_edge_case_texts()


@pytest.fixture(scope="session")
def awkward_docs(spark, awkward):
    return create_documents_df(spark, awkward)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, {})
