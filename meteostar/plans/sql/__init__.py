"""Reference SQL (DuckDB dialect) stating what several queries return.

Each `<query>.sql` file is a query over the input tables registered as
views under their own names. Files whose name starts with `_` hold shared
common table expressions; a query pulls one in with a `{{name}}`
placeholder (for example `{{staged}}` for `_staged.sql`).
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, with shared fragments substituted."""
    files = [f.name for f in resources.files(__package__).iterdir() if f.name.endswith(".sql")]
    fragments = {f[1:-4]: _text(f).strip() for f in files if f.startswith("_")}
    out = {}
    for f in sorted(files):
        if f.startswith("_"):
            continue
        sql = _text(f)
        for name, body in fragments.items():
            sql = sql.replace("{{" + name + "}}", body)
        out[f[:-4]] = sql.strip().rstrip(";")
    return out
