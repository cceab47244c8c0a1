"""Reading stored marts that are missing or damaged."""

import pytest
from pyspark.errors import AnalysisException

from ledgerline.sources.lake import Lake, read_mart


def test_a_damaged_mart_is_not_taken_for_a_missing_one(spark, tmp_path):
    lake = Lake(str(tmp_path))
    assert read_mart(spark, lake, "sales_by_day") is None
    (tmp_path / "gold" / "sales_by_day").mkdir(parents=True)  # a folder that lost its files
    with pytest.raises(AnalysisException):
        read_mart(spark, lake, "sales_by_day")
