"""Plain SQL definitions of the queries' results, in DuckDB's dialect, against which the jobs are tested.

Each lies in the ``sql`` folder of its query's package, and may select from the source tables and, by name,
from other definitions.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_sql_definitions(*more_folders: Path) -> dict[str, str]:
    """Return each definition, also from ``more_folders``, as a statement that needs only the source tables."""
    folders = (Path(__file__).parent, *more_folders)
    texts = {
        path.stem: path.read_text("utf-8")
        for folder in folders
        for path in folder.glob("*/sql/*.sql")
    }
    uses = {
        name: set(_TABLE_REFERENCE_PATTERN.findall(text)) & texts.keys()
        for name, text in sorted(texts.items())
    }

    needed: dict[str, list[str]] = {}
    for name in TopologicalSorter(uses).static_order():
        needed[name] = [
            *dict.fromkeys(
                part for used in sorted(uses[name]) for part in needed[used]
            ),
            name,
        ]
    return {
        name: "WITH "
        + ",\n".join(f"{part} AS (\n{texts[part]})" for part in parts)
        + f"\nSELECT * FROM {name}"
        for name, parts in needed.items()
    }
