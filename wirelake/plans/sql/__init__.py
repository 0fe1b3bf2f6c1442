"""Reference SQL (DuckDB dialect) stating what some queries return, used by the tests.

A file may include another one with a ``@name@`` placeholder, filled by :func:`reference_sql`.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str, **parts: str) -> str:
    """Text of ``name``.sql with each ``@part@`` replaced by the named reference SQL.

    A part may itself name its own parts as ``"file(part=other, ...)"``.
    """
    text = (_HERE / f"{name}.sql").read_text()
    for placeholder, other in parts.items():
        text = text.replace(f"@{placeholder}@", _expand(other))
    return text


def _expand(spec: str) -> str:
    if "(" not in spec:
        return reference_sql(spec)
    name, args = spec[:-1].split("(", 1)
    parts = {}
    depth, start, key = 0, 0, None
    for i, ch in enumerate(args + ","):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "=" and depth == 0 and key is None:
            key = args[start:i].strip()
            start = i + 1
        elif ch == "," and depth == 0:
            parts[key] = args[start:i].strip()
            key, start = None, i + 1
    return reference_sql(name.strip(), **parts)
