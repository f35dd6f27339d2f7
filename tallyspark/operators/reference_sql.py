"""Reference SQL of the reports, for checking them against an independent engine.

Each report has a plain SQL statement in ``operators/sql/<name>.sql`` written
for DuckDB over the raw tables (``invoice_lines``, ``extracts``,
``excluded_codes``, ``country_branches``) registered as views.  Report
statements read ``clean_sales``, which is supplied as a leading CTE; a
statement may embed another one as ``{name}`` and the white-space set as
``{WS}``.
"""

from __future__ import annotations

import re
from pathlib import Path

from tallyspark.functions.text import UNICODE_WHITESPACE

SQL_DIR = Path(__file__).with_name("sql")

_INCLUDE = re.compile(r"\{([A-Za-z_]\w*)\}")


def _whitespace_literal() -> str:
    return "(" + " || ".join(f"chr({ord(ch)})" for ch in UNICODE_WHITESPACE) + ")"


def _strip_comments(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def statement(name: str) -> str:
    """The statement in ``<name>.sql`` with its includes expanded (no clean_sales CTE)."""
    text = _strip_comments((SQL_DIR / f"{name}.sql").read_text())

    def expand(match: re.Match[str]) -> str:
        key = match.group(1)
        if key == "WS":
            return _whitespace_literal()
        return statement(key)

    return _INCLUDE.sub(expand, text)


def reads_clean_sales(name: str) -> bool:
    return re.search(r"\bclean_sales\b", statement(name)) is not None


def reference_sql(name: str) -> str:
    """A complete DuckDB query for report ``name`` over the raw tables."""
    body = statement(name)
    if name == "clean_sales" or not reads_clean_sales(name):
        return body
    head = f"WITH clean_sales AS (\n{statement('clean_sales')}\n)"
    if re.match(r"(?is)^with\s", body):
        return head + ",\n" + re.sub(r"(?is)^with\s", "", body, count=1)
    return head + "\n" + body


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
