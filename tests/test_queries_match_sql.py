"""Check that each query with a SQL equivalent returns the same columns, types and rows."""

import pytest

from placegraph.plans import sql
from placegraph.plans.catalog import QUERIES
from tests.support.tables import assert_same_rows


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in sql.list_query_names()]
)
def test_query_matches_reference_sql(spark, data_dir, database, name):
    result_df = QUERIES[name](spark, data_dir)
    expected = database.table(name)
    assert expected.num_rows > 0
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
