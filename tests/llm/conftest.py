import pytest
import sentencepiece

from foldgrade.llm import inputs
from foldgrade.llm.pii import Tagger
from foldgrade.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import make_edge_case_documents, write_tables
from tests.support import data_dir


@pytest.fixture(scope="session", params=["odd rows", "no rows", "sf0.01"])
def corpus(request, tmp_path_factory):
    """Return a directory containing the ``documents``, ``labels`` and ``benchmark`` tables."""
    if request.param == "sf0.01":
        return data_dir(request.param)
    folder = tmp_path_factory.mktemp("corpus")
    if request.param == "no rows":
        return write_tables(folder, [])
    labels = [
        (1, 0),
        (2, 0),
        (4, None),
        (6, 1),
        (6, 1),
        (7, 0),
        (7, 1),
        (None, 1),
        (99, 0),
    ]
    return write_tables(
        folder,
        make_edge_case_documents(),
        labels,
        [(1, None), (2, ""), (None, "one"), (3, "..."), (3, "...")],
    )


@pytest.fixture(scope="session")
def tagger(spark):
    return Tagger.fit(
        generate_synthetic_examples(inputs.read(spark, data_dir("sf0.01"), "documents"))
    )


@pytest.fixture(scope="session")
def piece_model():
    return inputs.load_sentencepiece_model()


@pytest.fixture(scope="session")
def piece_library():
    return sentencepiece.SentencePieceProcessor(
        model_file=inputs.get_tokenizer_path("piece_bpe_32k.model")
    )
