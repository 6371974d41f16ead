"""Reference SQL statements, in DuckDB's dialect, used to validate job output.

A job's statement is ``sql/<job>.sql`` in its package and reads the input tables by name. It favours
clarity over scalability. A ``{{name}}`` placeholder expands to the statement with that name, or to
the shared fragment ``_<name>.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the SQL for a job or fragment, recursively expanding its placeholders."""
    template = (_SQL_FILES.get(name) or _SQL_FILES[f"_{name}"]).read_text(
        encoding="utf-8"
    )
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_statement(match[1]), template)


def load_job_statements() -> dict[str, str]:
    """Load all available job statements, keyed by job name."""
    return {
        name: load_statement(name)
        for name in sorted(_SQL_FILES)
        if not name.startswith("_")
    }
