"""Check that every query handles empty tables and has no cross join or row-wise UDF in its plan."""

import pytest

from forumscope.queries.catalog import discover_queries
from tests.conftest import UNSCALABLE_OPERATORS
from tests.support import assert_same_table, get_query_plan, run_sql
from tests.test_queries_against_sql import REFERENCE_SQL


@pytest.fixture(scope="module")
def empty_dir(make_tables):
    return make_tables()


@pytest.mark.parametrize("name", discover_queries())
def test_query_on_empty_tables(spark, empty_dir, name):
    query = discover_queries()[name]
    df = query(spark, empty_dir)
    assert not UNSCALABLE_OPERATORS.search(get_query_plan(df))
    result = df.toArrow()
    if query in REFERENCE_SQL:
        assert_same_table(result, run_sql(REFERENCE_SQL[query], empty_dir))
    elif name == "live_crawl":
        assert set(result["success"].to_pylist()) == {False}
    else:
        assert len(result) == 0
