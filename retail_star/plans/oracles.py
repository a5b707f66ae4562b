"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file computes a job's result directly from the raw
tables, registered as views under their table names, without any of this
library's code. Tests run both and compare. Jobs whose result is approximate,
sampled by hash, generated or written to files have no file here.
"""

from __future__ import annotations

from importlib import resources


def load_oracles() -> dict[str, str]:
    """Job name -> SQL text, for every SQL file shipped with the package."""
    folder = resources.files("retail_star.plans") / "sql"
    return {f.name[:-4]: f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".sql")}
