"""Reference implementations of the jobs in plain DuckDB SQL, used by tests to verify results.

The queries use brute force: no grid indexes, sketches or salting. A file may select from the input
tables and from other files in this package, declared on its first line as ``-- uses: a, b``.
"""

import re
from importlib import resources


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql`` along with all of its dependencies."""
    return with_dependencies(_read(name))


def with_dependencies(text: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        header_match = re.match(r"-- uses: (.*)", sql)
        for name in header_match[1].split(", ") if header_match else ():
            if name not in ctes:
                collect_dependencies(body := _read(name))
                ctes[name] = body

    collect_dependencies(text)
    if not ctes:
        return text
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{text})"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
