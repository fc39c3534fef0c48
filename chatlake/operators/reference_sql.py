"""Plain SQL statements of what some jobs compute, over tables registered under their names.

They are kept as an independent statement of the result (for example, to check
a job against another SQL engine), not as the way the jobs run.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` beside the operator modules."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Jobs that have a stored SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
