"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file reads the input tables as views named after them and
is an independent statement of the job ``<name>``; the test suite compares the
two.  Percentages use integer arithmetic so that they round half away from zero
from the exact ratio, as the jobs do.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()
