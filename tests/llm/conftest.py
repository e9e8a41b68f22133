import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory, small_dir):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "embeddings", "conversations"):
        table = pq.read_schema(f"{small_dir}/{name}.parquet").empty_table()
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
