import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from skyledger.llm.queries import load_production_vocabulary


@pytest.fixture(scope="session")
def sample_docs(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="session")
def sample_labels(data_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def vocabulary():
    return load_production_vocabulary(end_id=7)


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a reference encoder that passes a whole text directly to the tokenizers library."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode_batch_fast(
        [text or ""], add_special_tokens=False
    )[0].ids
