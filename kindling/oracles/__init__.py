"""Reference SQL for DuckDB stating what some queries return, used to test them.

Each ``.sql`` file in this folder is named after the query it states and runs
over the source tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources

ORACLE_SQL: dict[str, str] = {
    path.name[:-4]: path.read_text()
    for path in resources.files(__name__).iterdir()
    if path.name.endswith(".sql")
}
