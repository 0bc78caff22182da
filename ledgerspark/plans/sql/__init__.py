"""Reference SQL for the queries whose result SQL can state exactly.

One ``<query>.sql`` file per query, in DuckDB's dialect, over the landed
tables registered as views under their own names.  Tests run each file and
compare it with the Spark job of the same name.
"""

from __future__ import annotations

from importlib import resources


def load_all() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
