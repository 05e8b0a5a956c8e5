"""Check that each data-directory query with reference SQL returns the same result as that SQL."""

import inspect
from pathlib import Path

import pytest

import meterlake
from meterlake.operators import queries as operators
from meterlake.plans import queries as plans
from meterlake.quality import queries as quality
from meterlake.reports import queries as reports
from meterlake.sources import queries as sources
from meterlake.sql_files import read_query_sql
from tests.comparison import assert_matches_sql

QUERIES = [
    query
    for module in (sources, operators, plans, quality, reports)
    for _, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and read_query_sql(query)
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), read_query_sql(query), data_dir)
