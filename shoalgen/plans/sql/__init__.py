"""DuckDB statements of what some jobs return, one ``<job>.sql`` file per
job, over the input tables registered as views under their own names.
Tests run each statement and compare its rows with the Spark job's."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Job name to SQL text for every ``.sql`` file here."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
