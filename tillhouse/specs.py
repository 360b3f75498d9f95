"""Executable specifications: plain DuckDB SQL that defines each job's expected output.

A job's specification is ``sql/<job>.sql`` next to its module. It favors readability over performance and queries
the feed views and the shared CTEs in ``sql/layers.sql``. Tests compare each job's output against it.
"""

from collections.abc import Callable
from importlib.resources import files


def get_spec_sql(job: Callable) -> str | None:
    """Return the self-contained SQL specification for ``job``, or None if its result has no SQL specification."""
    package = job.__module__.rpartition(".")[0]
    if (
        not package
        or not (spec_file := files(package) / "sql" / f"{job.__name__}.sql").is_file()
    ):
        return None
    return with_layer_ctes(spec_file.read_text(encoding="utf-8"))


def with_layer_ctes(query: str) -> str:
    """Prepend the shared layer CTEs, such as ``silver``, to ``query``."""
    layer_ctes = (files("tillhouse") / "sql" / "layers.sql").read_text(encoding="utf-8")
    return f"{layer_ctes}\nSELECT * FROM (\n{query}\n)"
