"""Every query with a SQL statement returns the same rows and columns as the statement."""

import pytest

from helpers import diff, duck, same_rows
from wardflow import jobs
from wardflow.plans.statements import query_sql

STATEMENTS = query_sql()


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    got = df.collect()
    ref = con.execute(STATEMENTS[name])
    ref_cols = [d[0] for d in ref.description]
    expected = ref.fetchall()
    assert df.columns == ref_cols
    assert same_rows(got, expected), diff(got, expected)


@pytest.fixture(scope="module")
def odd_dir(sf001):
    import os
    path = os.path.join(os.path.dirname(sf001), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scale folders")
    return path


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    df = getattr(jobs, name)(spark, odd_dir)
    got = df.collect()
    expected = odd_con.execute(STATEMENTS[name]).fetchall()
    assert same_rows(got, expected), diff(got, expected)
