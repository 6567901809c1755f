"""Reference SQL (DuckDB) for the jobs whose result plain SQL states exactly.

Tests run each statement over the same Parquet tables, registered as views
under their names, and compare the rows with the Spark job.  The SQL files
sit beside this module, one per job, named after it.
"""

from __future__ import annotations

import os

_HERE = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    if os.path.isdir(_HERE):
        for f in sorted(os.listdir(_HERE)):
            if f.endswith(".sql"):
                with open(os.path.join(_HERE, f), encoding="utf-8") as fh:
                    out[f[:-4]] = fh.read()
    return out
