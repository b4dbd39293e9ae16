"""Test helpers for reading tables without Spark and comparing results."""

import contextlib
import io
import math
import random
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from forumscope.queries.common_sql import CURRENT_POSTS, RENDERED_PROMPT
from tests import plain


def read_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def evaluate(spark, column_fn, texts: list) -> list:
    """Apply ``column_fn`` to a column of ``texts`` and return the results as a list."""
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return df.select(column_fn(F.col("text"))).toArrow().column(0).to_pylist()


def assert_matches_reference(spark, column_fn, reference_fn, texts: list) -> None:
    for text, actual in zip(texts, evaluate(spark, column_fn, texts), strict=True):
        assert actual == reference_fn(text), repr(text)


def generate_fuzz_strings(
    fragments: list[str], count: int = 2_000, longest: int = 16
) -> list[str]:
    """Generate random concatenations of ``fragments``, using a fixed seed for reproducibility."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]


def get_query_plan(df, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue().split("== Initial Plan ==")[0 if mode == "simple" else -1]


def get_shuffle_exchanges(df) -> list[tuple[set[str], set[str]]]:
    """Return the partitioning keys and input columns of each hash shuffle in the query plan."""
    pattern = r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning(.*)"
    return [
        tuple(set(re.findall(r"(\w+)#", names)) for names in (keys, columns))
        for columns, keys in re.findall(pattern, get_query_plan(df, "formatted"))
    ]


def get_shuffle_write_bytes(spark) -> int:
    """Return the session's cumulative shuffle write size in bytes."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    executors = sc.statusStore().executorList(False)
    return sum(executors.apply(n).totalShuffleWrite() for n in range(executors.size()))


def count_scanned_rows(df) -> int:
    """Collect ``df`` and sum the output rows of its scan nodes. Requires AQE to be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = map(leaves.apply, range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def get_modification_times(directory) -> dict:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def run_sql(statement: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def build_wide_item_vectors(data_dir) -> dict[str, tuple[list[int], np.ndarray]]:
    """Return sorted IDs and 128-dimensional stub embeddings, keyed by source (record or post)."""
    statements = {
        "record": f"SELECT record_id, {RENDERED_PROMPT} FROM community_records",
        "post": f"SELECT post_id, text FROM {CURRENT_POSTS} WHERE text IS NOT NULL",
    }
    vectors_by_source = {}
    for source, statement in statements.items():
        ids, texts = run_sql(f"{statement} ORDER BY 1", data_dir).to_pydict().values()
        vectors_by_source[source] = ids, np.array(
            [plain.stub_embedding(text, 128) for text in texts]
        )
    return vectors_by_source


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        )
    return left == right


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [repr(value) for value in row if not isinstance(value, float | list)]

    tuples = (tuple(row.values() if isinstance(row, dict) else row) for row in rows)
    return sorted(tuples, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point rounding."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row) or actual_row == expected_row
    assert len(actual) == len(expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert [*map(_type_name, actual.schema.types)] == [
        *map(_type_name, expected.schema.types)
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )
