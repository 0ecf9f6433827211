import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import Corpus, build_edge_case_documents, write_table


@pytest.fixture(scope="session")
def sample(data_root):
    """The generated corpus of 1,000 documents."""
    return Corpus(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """An edge-case corpus with nulls, empty and very long texts, ties, duplicate rows and extra columns."""
    corpus_dir = tmp_path_factory.mktemp("odd")
    write_table(corpus_dir, "documents", build_edge_case_documents())
    blank_pages = {
        "page_id": [None, 7, 7],
        "url": [None, "", ""],
        "html": [None, "<script>", "<script>"],
    }
    write_table(corpus_dir, "pages", pa.table(blank_pages))
    return Corpus(corpus_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory, sample):
    corpus_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "embeddings", "pages"):
        write_table(
            corpus_dir,
            name,
            pq.read_schema(f"{sample.path}/{name}.parquet").empty_table(),
        )
    return Corpus(corpus_dir)


@pytest.fixture(scope="session", params=["odd", "empty", "sample"])
def corpus(request):
    return request.getfixturevalue(request.param)
