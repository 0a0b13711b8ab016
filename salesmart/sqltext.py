"""Access to the SQL statements stored beside the modules.

Each ``.sql`` file states, in plain SQL over tables named after the eight
operational tables, what one job returns. They document the jobs and let
tests compare a Spark plan with an independent SQL engine.
"""

from __future__ import annotations

from importlib import resources


def load(package: str, name: str) -> str:
    """The text of ``{name}.sql`` in ``package`` (for example ``salesmart.operators``)."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
