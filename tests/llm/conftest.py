"""Small tables that the tests build; all texts, addresses and numbers in them are made up."""

import pytest
from pyspark.sql import functions as F


@pytest.fixture
def with_odd_columns():
    """Adds columns whose names clash with ones that the operators use inside."""
    def add(df):
        for name in ("id", "word", "block", "size", "tile", "part", "hash"):
            df = df.withColumn(name, F.lit("x"))
        return df

    return add
