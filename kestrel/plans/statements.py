"""SQL statements of what the jobs return, for DuckDB over the landed tables.

A statement lies in ``sql/<job>.sql`` and may read other statements by their names, like tables.
"""

from __future__ import annotations

import re
from pathlib import Path

FOLDER = Path(__file__).resolve().parent / "sql"


def names() -> list[str]:
    """The jobs whose result is stated."""
    return sorted(path.stem for path in FOLDER.glob("*.sql"))


def _needed(name: str, known: dict[str, str]) -> None:
    """Collect a statement after all those it reads."""
    text = (FOLDER / f"{name}.sql").read_text()
    code = re.sub(r"--.*", "", text)
    for other in names():
        if other != name and other not in known and re.search(rf"\b{other}\b", code):
            _needed(other, known)
    known[name] = text


def statement(name: str) -> str:
    """One statement that stands alone, with those it reads put before it."""
    known: dict[str, str] = {}
    _needed(name, known)
    text = known.pop(name)
    before = ",\n".join(f"{other} AS (\n{sql})" for other, sql in known.items())
    return f"WITH {before}\nSELECT * FROM (\n{text})" if before else text
