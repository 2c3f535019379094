import pytest

from tailback.llm.tasks import BLOCK_BYTES_SETTING
from tailback.session import session_settings


@pytest.fixture
def small_blocks(spark):
    """Lower the block size so that even a small corpus is split into many blocks, buckets and shards."""
    with session_settings(spark, {BLOCK_BYTES_SETTING: "8000"}):
        yield


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")
