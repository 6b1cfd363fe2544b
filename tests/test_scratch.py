from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from dropmart.sources.folders import Scratch
from tests.rows import collect_sorted


def test_scratch_partitions_can_be_dropped_independently(spark):
    with Scratch(spark) as scratch, Scratch(spark) as other_scratch:
        even_df, odd_df, empty_df = scratch.store_parts(
            spark.range(4), F.col("id") % 2, 3
        )
        assert (collect_sorted(even_df), collect_sorted(empty_df)) == ([(0,), (2,)], [])
        files = [Path(urlparse(file).path) for file in even_df.inputFiles()]
        with pytest.raises(KeyError):
            other_scratch.drop_part(even_df)
        assert files and all(file.exists() for file in files)

        scratch.drop_part(even_df)
        assert not any(file.exists() for file in files)
        assert collect_sorted(odd_df) == [(1,), (3,)]
