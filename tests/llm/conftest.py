import pytest

from tests.llm.corpora import (
    create_documents_df,
    assign_doc_ids,
    edge_case_texts,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return assign_doc_ids(edge_case_texts())


@pytest.fixture(scope="session")
def docs(spark, texts):
    return with_clashing_columns(create_documents_df(spark, texts))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])
