"""SQL statements, beside the plans, of what some queries return.

Each ``<name>.sql`` file in this folder states the result of the query of
the same name over the collection's tables registered as views under
their table names.  They are independent statements of the semantics, used
to check the Spark plans.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def statement(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
