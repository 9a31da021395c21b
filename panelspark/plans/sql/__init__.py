"""SQL twins of the jobs, written for DuckDB over the input tables registered as views.

Each ``<query>.sql`` states what one job returns in plain SQL; tests compare the job with it.
Shared common table expressions live in ``fragments/``.  The first line of a file,
``-- uses: a, b``, names the fragments it needs; :func:`load` prepends them, with their own
dependencies first, as one ``WITH`` clause.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

from panelspark.functions.stats import student_t_quantile_scalar

HERE = Path(__file__).parent
FRAGMENTS = HERE / "fragments"

# Largest degrees of freedom tabulated for the prediction bands in SQL.
MAX_TABULATED_DF = 400


def _parse(text: str) -> tuple[list[str], str]:
    first, _, body = text.partition("\n")
    uses = []
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    else:
        body = text
    return uses, body.strip()


@lru_cache(maxsize=None)
def _t_table() -> str:
    rows = ", ".join(f"({nu}, {student_t_quantile_scalar(0.975, nu)!r})" for nu in range(1, MAX_TABULATED_DF + 1))
    return f"tq AS (SELECT * FROM (VALUES {rows}) t(nu, t))"


def _fragment(name: str) -> tuple[list[str], str]:
    if name == "tq":
        return [], _t_table()
    return _parse((FRAGMENTS / f"{name}.sql").read_text())


def load(name: str) -> str:
    """The runnable SQL of one query, with its fragments as a WITH clause."""
    uses, body = _parse((HERE / f"{name}.sql").read_text())
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        deps, _ = _fragment(n)
        for d in deps:
            visit(d)
        order.append(n)

    for u in uses:
        visit(u)
    if not order:
        return body
    return "WITH " + ",\n".join(_fragment(n)[1] for n in order) + "\n" + body


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load_all() -> dict[str, str]:
    return {n: load(n) for n in names()}
