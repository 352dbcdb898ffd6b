"""DuckDB SQL stating what some jobs compute, used to test the jobs.

Each ``<job>.sql`` file reads the input tables as views named after them and returns the
rows the job of the same name in :mod:`attritionlab.plans.jobs` must return.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def statements() -> dict[str, str]:
    """Job name to its SQL text."""
    out = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name)) as fh:
                out[name[:-4]] = fh.read()
    return out
