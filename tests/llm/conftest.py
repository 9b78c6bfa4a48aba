import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    tables = {
        "documents": corpora.make_document_rows(),
        "benchmark": corpora.make_benchmark_rows(),
        "pages": corpora.make_page_rows(),
    }
    return corpora.write(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpora.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["stored_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
