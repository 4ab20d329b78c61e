import pytest

from tests.llm.samples import CONFLICTING_COLUMNS, make_edge_case_texts, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        make_edge_case_texts(),
        CONFLICTING_COLUMNS,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(scope="session")
def given_corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(params=["odd_corpus", "empty_corpus", "given_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
