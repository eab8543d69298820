"""DuckDB SQL stating independently what each job returns, over the raw tables
registered as views under their own names (``purchases``, ``shoppers``, ``articles``,
``shopper_updates``, ``landing_lines``).

Reports share ``standard_star.sql``: common table expressions that derive the standard
star (validated loads of 2019 and 2020, every customer) with plain set logic instead of
the load machinery.  The tests run each statement in DuckDB and compare it with the
Spark job.  Money is compared exactly: where DuckDB would fall back to floating point
(averages, percentage change), the statements use integer micro-units.
"""

from __future__ import annotations

from importlib import resources

STAR_PREFIX = "standard_star"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] != STAR_PREFIX)


def statement(name: str) -> str:
    """The full statement for ``name``.  A file whose first line is ``-- uses: standard_star``
    is appended to the star's common table expressions; with another name, the file may
    read what that statement returns as a table of that name.  One that reads
    ``-- same as: other`` returns what ``other`` returns."""
    body = _text(name)
    first = body.lstrip().splitlines()[0] if body.strip() else ""
    if first.startswith("-- same as:"):
        return statement(first.split(":", 1)[1].strip())
    if first.strip() == f"-- uses: {STAR_PREFIX}":
        rest = body.lstrip()[len(first):].lstrip()
        if rest.upper().startswith("WITH "):
            rest = ",\n" + rest[5:]
        else:
            rest = "\n" + rest
        return "WITH " + _text(STAR_PREFIX).strip() + rest
    if first.startswith("-- uses:"):
        other = first.split(":", 1)[1].strip()
        rest = body.lstrip()[len(first):].lstrip()
        return f"WITH {other} AS ({statement(other)})" + (f", {rest[5:]}" if rest.upper().startswith("WITH ") else f"\n{rest}")
    return body
