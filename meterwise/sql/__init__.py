"""Reference SQL of queries whose result SQL can state, used to test them.

Each ``<query>.sql`` file computes what the query of that name returns, in
DuckDB's dialect over views named after the tables.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
