"""Plain-SQL statements of what some jobs compute, kept beside their code.

Each ``<name>.sql`` file in this folder states one job's result in standard
SQL over tables named like the inputs. Parameters are written ``$name``.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

HERE = Path(__file__).parent


def sql_names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load_sql(name: str, **params: object) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return Template(text).substitute({k: str(v) for k, v in params.items()})
