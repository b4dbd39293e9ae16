import os
import re
from contextlib import ExitStack

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from forumscope.session import create_session, temporary_settings
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import get_query_plan

UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries failed tasks, as a cluster would."""
    session = create_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Use a small batch size so that even small tables span multiple Arrow batches.
            "spark.sql.execution.arrow.maxRecordsPerBatch": "257",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def make_tables(sample_dir, tmp_path_factory):
    """Return a factory that writes rows by table name, optionally appended to the sample data."""

    def write_tables(with_sample: bool = False, **rows_by_table: list[dict]) -> str:
        output_dir = tmp_path_factory.mktemp("tables")
        for name in EDGE_CASE_ROWS:
            sample = pq.read_table(os.path.join(sample_dir, f"{name}.parquet"))
            new_rows = pa.Table.from_pylist(rows_by_table.get(name, []), sample.schema)
            tables = (
                [sample, new_rows]
                if with_sample or name == "size_classes"
                else [new_rows]
            )
            pq.write_table(pa.concat_tables(tables), output_dir / f"{name}.parquet")
        return str(output_dir)

    return write_tables


@pytest.fixture(scope="session")
def data_dir(make_tables):
    """Return a directory containing the sample tables with edge-case rows appended."""
    return make_tables(with_sample=True, **EDGE_CASE_ROWS)


@pytest.fixture
def settings(spark):
    """Provide a function that overrides session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(
            temporary_settings(spark, overrides)
        )


@pytest.fixture
def written(monkeypatch):
    """Capture written DataFrames and assert their plans have no cross joins or row-wise UDFs."""
    written_dfs, original_write = [], DataFrame.write

    def checked_write(df):
        assert not UNSCALABLE_OPERATORS.search(get_query_plan(df))
        written_dfs.append(df)
        return original_write.fget(df)

    monkeypatch.setattr(DataFrame, "write", property(checked_write))
    return written_dfs
