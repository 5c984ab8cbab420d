"""Jobs of the library by name, for tests."""

from __future__ import annotations

from orderlens.plans import checks, maintenance, orders, sales

PLAN_MODULES = (orders, sales, checks, maintenance)


def job(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
