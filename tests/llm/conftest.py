import pytest

from tests.llm.corpora import awkward_corpus


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return awkward_corpus(tmp_path_factory.mktemp("awkward_corpus"))


@pytest.fixture(scope="session")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample", "awkward"])
def corpus(request):
    return request.getfixturevalue(request.param)
