"""What each job returns, stated in plain SQL for DuckDB over the input tables.

The statements lie in the ``sql`` folders beside the jobs. They list every pair and rank with
windows, so they don't scale; they are the independent check on the jobs that do. ``$name`` in a
statement stands for the statement of that name.
"""

from importlib.resources import files
from string import Template

_SQL_DIRS = [files("kinfold.plans") / "sql", files("kinfold.streaming") / "sql"]


def load_sql_definition(name: str) -> str:
    """The complete statement of one name."""
    for folder in _SQL_DIRS:
        if (file := folder / f"{name}.sql").is_file():
            template = Template(file.read_text())
            used = {
                other: f"(\n{load_sql_definition(other)})"
                for other in template.get_identifiers()
            }
            return template.safe_substitute(used)
    raise LookupError(f"No SQL states {name}")
