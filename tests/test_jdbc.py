"""Rows written to a database and read back over several connections."""

from starmart.plans import table_ops, upsert
from tests.helpers import assert_same_rows, duck


def test_rows_come_back_unchanged_over_split_reads(spark, sf_small):
    rows = table_ops.jdbc_table_io_query(spark, sf_small)
    assert rows.rdd.getNumPartitions() > 1
    assert_same_rows(rows, duck(sf_small), upsert.UPSERT_USERS_SQL)
