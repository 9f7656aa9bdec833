"""Reference SQL, one file per job, stating in plain SQL what the job returns.

Each file reads the stored tables as views under their own names (shop_events,
event_lines, runs, ...). The jobs in ``shopmart.plans`` are checked against
them.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """Text of ``<name>.sql`` from this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
