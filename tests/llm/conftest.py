import pytest

from tests.llm.corpus import write_tables


@pytest.fixture(scope="package", params=["shared", "awkward", "empty"])
def corpus_dir(request, data_root, tmp_path_factory):
    """Return the corpus directory, parametrized over shared, edge-case and empty tables."""
    if request.param == "shared":
        return data_root / "sf0.001"
    return write_tables(
        tmp_path_factory.mktemp(request.param), empty=request.param == "empty"
    )
