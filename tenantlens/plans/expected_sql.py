"""Expected results of the jobs as SQL, written for DuckDB over the export tables.

Each job whose result plain SQL can state has its own ``sql/<job>.sql`` file. Shared
building blocks (the latest listing, the assignment set, the inventory, the validated
requests, ...) are common table expressions in ``sql/cte/``; a job's file names the
ones it uses in a leading ``-- needs:`` line and they are prepended in dependency
order. The statements are an independent statement of each result, used by the tests
to check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _needs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith("-- needs:"):
        return []
    return [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]


def _body(text: str) -> str:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith("-- needs:"):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def _cte_order(names: list[str]) -> list[str]:
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for dep in _needs((SQL_DIR / "cte" / f"{name}.sql").read_text()):
            visit(dep)
        order.append(name)

    for n in names:
        visit(n)
    return order


def compose(text: str) -> str:
    """A self-contained statement: the needed shared CTEs, then the job's own SQL."""
    ctes = _cte_order(_needs(text))
    body = _body(text)
    if not ctes:
        return body
    prefix = ",\n".join(f"{n} AS (\n{_body((SQL_DIR / 'cte' / f'{n}.sql').read_text())}\n)" for n in ctes)
    if body[:4].upper() == "WITH":
        return f"WITH {prefix},\n{body[4:].lstrip()}"
    return f"WITH {prefix}\n{body}"


def expected_sql() -> dict[str, str]:
    """Every job's expected-result statement, by job name."""
    return {p.stem: compose(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
