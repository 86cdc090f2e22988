"""Every job that carries a ``<JOB>_SQL`` statement must return what the statement returns."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import tidewater.plans as plans_pkg
from oracle import assert_same_rows, duckdb_frame


def _cases():
    out = []
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        module = importlib.import_module(f"tidewater.plans.{info.name}")
        for name, value in vars(module).items():
            if not name.endswith("_SQL") or not isinstance(value, str):
                continue
            fn = getattr(module, name[:-4].lower(), None)
            if fn is None or not callable(fn):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] != ["spark", "data_dir"]:
                continue
            out.append(pytest.param(fn, value, id=f"{info.name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("fn,sql", _cases())
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, fn, sql, which):
    data_dir = f"{data_root}/{which}"
    ordered = "ORDER BY" in sql.upper().split(")")[-1]
    assert_same_rows(fn(spark, data_dir), duckdb_frame(data_dir, sql), ordered=ordered)
