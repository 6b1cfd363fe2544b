import pytest

from dropmart.llm import arrays
from dropmart.session import session_settings


@pytest.fixture(scope="package", autouse=True)
def many_small_blocks(spark):
    """Reduce the block size so that even small test corpora exercise block boundaries."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(arrays, "BLOCK_BYTES", 4_000)
        with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
            yield
