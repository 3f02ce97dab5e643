"""Every job that carries reference SQL matches it, as a multiset of rows.

It runs at sf0.01 and, when the data folder has one, over the ``odd`` copy of
the tables, which holds NULLs, repeated rows and repeated keys.
"""

import importlib
import os

import pytest

from tests.compare import assert_same, duck

MODULES = ("online", "offline", "customers", "journeys", "summary", "features", "feed", "views")


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"redeemkit.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, name, None)):
                    yield pytest.param(mod, name, getattr(mod, attr), id=name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("mod,name,sql", list(_cases()))
def test_matches_reference_sql(spark, tables, mod, name, sql):
    path, con = tables
    assert_same(getattr(mod, name)(spark, path), con, sql)
