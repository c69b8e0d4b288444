"""Fixture providing the directories of the generated, edge-case and empty corpus datasets."""

import os
from pathlib import Path

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def corpus_folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    return {
        "generated": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "awkward": corpora.write_datasets(tmp_path_factory.mktemp("awkward-corpus")),
        "empty": corpora.write_datasets(
            tmp_path_factory.mktemp("empty-corpus"), empty=True
        ),
    }
