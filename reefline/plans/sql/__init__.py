"""DuckDB SQL stating what some queries return, used to test them.

Each ``<query>.sql`` file is written from the query's rules over the tables
registered as views under their names; tests compare Spark results with it.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file beside this module."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
