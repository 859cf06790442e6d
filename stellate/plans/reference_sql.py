"""Reference SQL for the jobs whose result can be stated as one query.

The statements are written independently of the DataFrame code, in a
portable dialect (they run on DuckDB over the same tables registered as
views under their names), and serve as executable specifications in tests.
Shared fragments are spliced in with ``{fragment}`` placeholders.
"""

from __future__ import annotations

from importlib import resources

FRAGMENTS = ("staging_ctes", "fact_ctes", "calendar_ctes")


def _text(name: str) -> str:
    return resources.files("stellate.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    folder = resources.files("stellate.plans").joinpath("sql")
    names = sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
    return [n for n in names if n not in FRAGMENTS]


def reference_sql(name: str) -> str:
    """The statement for ``name`` with its fragments filled in."""
    text = _text(name)
    for frag in FRAGMENTS:
        placeholder = "{" + frag + "}"
        if placeholder in text:
            body = "\n".join(l for l in _text(frag).splitlines() if not l.startswith("--"))
            text = text.replace(placeholder, body)
    return text
