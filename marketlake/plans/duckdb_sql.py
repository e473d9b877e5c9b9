"""DuckDB statements that state, independently of Spark, what some jobs return.

Each ``sql/<job>.sql`` file (beside the batch jobs in ``plans`` and beside the
incremental jobs in ``streaming``) is a query over the landed tables registered
as views under their own names. A first line ``-- uses: a, b`` makes the results
of the statements ``a`` and ``b`` available under those names (they are inlined
as common table expressions). The test suite runs the statements with DuckDB
and compares their rows with the Spark job of the same name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = [Path(__file__).with_name("sql"), Path(__file__).parents[1] / "streaming" / "sql"]


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [n.strip() for n in first[len("-- uses:"):].split(",") if n.strip()]
    return []


def _expand(name: str, raw: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"statements use each other in a cycle: {' -> '.join(seen + (name,))}")
    text = raw[name]
    deps = _uses(text)
    if not deps:
        return text
    ctes = ",\n".join(f"{d} AS (\n{_expand(d, raw, seen + (name,))}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{text}\n)"


def statements() -> dict[str, str]:
    """Job name -> self-contained DuckDB SQL text, for every job that has one."""
    raw = {
        p.stem: p.read_text().rstrip().rstrip(";") for folder in SQL_DIRS for p in sorted(folder.glob("*.sql"))
    }
    return {name: _expand(name, raw) for name in raw}
