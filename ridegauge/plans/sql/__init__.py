"""What the jobs return, stated in plain DuckDB SQL over the extracts, one file per job.

The statements favour the obvious formulation over the scalable one, which makes them an
independent check of the jobs.
"""

from importlib.resources import files


def get_sql_statements() -> dict[str, str]:
    """Each statement by the name of its job."""
    paths = sorted(files(__name__).iterdir(), key=lambda path: path.name)
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
        if path.name.endswith(".sql")
    }
