"""Reference SQL that defines each query's expected result. The tests run it in DuckDB.

Each statement lives in the ``sql`` folder of its query's package. A ``${name}`` placeholder expands
to ``name.sql`` as a subquery, so that a rule such as "valid flight" is defined once.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_specs(extra_roots: Iterable[Path] = ()) -> dict[str, str]:
    """Load the SQL in the library and under ``extra_roots`` by name, with placeholders expanded."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for root in (Path(__file__).parent, *extra_roots)
        for path in sorted(root.glob("*/sql/*.sql"))
    }

    def expand(name: str) -> str:
        return _PLACEHOLDER_PATTERN.sub(
            lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in templates}
