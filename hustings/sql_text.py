"""Reference SQL that defines the expected query results, in DuckDB's dialect.

Each ``.sql`` file is stored next to the code it describes and is written for clarity, not for scale. The tests validate
the Spark jobs against it. A statement reads the input tables by name and may use the decoded views in ``operators``.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_VIEWS_DIR = _PACKAGE_DIR / "operators"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE_DIR.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Sketches, models and free-form payloads have none."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` as a self-contained statement, inlining the views it references as CTEs."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    views = [
        view.stem
        for view in sorted(_VIEWS_DIR.glob("*.sql"))
        if re.search(rf"(FROM|JOIN) {view.stem}\b", sql)
    ]
    if not views:
        return sql
    ctes = ",\n".join(f"{view} AS (\n{load_sql(view)}\n)" for view in views)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"
