import os

import pytest

from skyward.sources.tables import read_table


@pytest.fixture(scope="session")
def tables(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    return lambda name: read_table(spark, base, name)


@pytest.fixture()
def texts(spark):
    """Rows ``(doc_id, text)`` with more columns whose names operators might use themselves."""

    def make(rows):
        return spark.createDataFrame(
            [(i, t, "s", "en", 0, "x") for i, t in rows], "doc_id long, text string, source string, lang string, score int, fp string"
        )

    return make
