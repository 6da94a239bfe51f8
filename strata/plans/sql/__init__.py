"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``<name>.sql`` file is one query over the raw tables registered as views under
their own names (``order_feed``, ``event_feed``, ...). A file may include another as
``{{other}}``, which is replaced by that file's text; tests run the expanded SQL in DuckDB
and compare it with the Spark result.
"""
from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load(name: str) -> str:
    """The expanded SQL text of ``name.sql``."""
    text = (_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + load(m.group(1)).rstrip().rstrip(";") + ")", text).rstrip().rstrip(";")


def available() -> list[str]:
    """Names of all reference queries (files not starting with an underscore)."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))
