"""Assembling the DuckDB statements that restate each job's result.

A ``<job>.sql`` file beside the job modules holds one statement over the raw
extracts (registered as views under their table names).  A first line
``-- with: a, b`` names other statements that the file reads as if they were
tables; they are prepended as CTEs.  Names without a file, such as
``employee_roster``, are results of the library that are tested on their own:
whoever runs the statement registers them as tables (:func:`given_tables`).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def _read(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = text.splitlines()
    deps: list[str] = []
    body_lines = []
    for line in lines:
        stripped = line.strip()
        if stripped.lower().startswith("-- with:"):
            deps += [d.strip() for d in stripped.split(":", 1)[1].split(",") if d.strip()]
        else:
            body_lines.append(line)
    return deps, "\n".join(body_lines).strip().rstrip(";")


def _collect(name: str, order: list[str], seen: set[str]) -> None:
    deps, _ = _read(name)
    for dep in deps:
        if dep not in seen and (SQL_DIR / f"{dep}.sql").exists():
            _collect(dep, order, seen)
            seen.add(dep)
            order.append(dep)


def check_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    order: list[str] = []
    _collect(name, order, set())
    _, body = _read(name)
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_read(dep)[1]}\n)" for dep in order)
    lines = body.splitlines()
    comments = []
    while lines and (not lines[0].strip() or lines[0].lstrip().startswith("--")):
        comments.append(lines.pop(0))
    statement = "\n".join(lines).lstrip()
    head = "\n".join(comments + [""]) if comments else ""
    if statement[:4].upper() == "WITH":
        return f"{head}WITH {ctes},\n{statement[4:].lstrip()}"
    return f"{head}WITH {ctes}\n{statement}"


def given_tables(name: str) -> set[str]:
    """The tables that job ``name``'s statement reads beside the raw extracts."""
    deps, _ = _read(name)
    files = {dep for dep in deps if (SQL_DIR / f"{dep}.sql").exists()}
    return (set(deps) - files).union(*map(given_tables, files))


def available_checks() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
