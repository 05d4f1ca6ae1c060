"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from pigeonhole.llm.blocks import BLOCK_BYTES_SETTING
from pigeonhole.llm.corpus import SCHEMAS
from pigeonhole.session import default_settings
from tests.support import make_df


@pytest.fixture
def small_blocks(spark):
    """Lower the block size so that even a small corpus spans several blocks and groups."""
    with default_settings(spark, {BLOCK_BYTES_SETTING: "60000"}):
        yield


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    """A data directory in which every corpus table is empty."""
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name, schema in SCHEMAS.items():
        make_df(spark, schema, []).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)
