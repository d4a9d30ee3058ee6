"""Check for circular imports, since users may import modules in any order."""

import ast
from graphlib import TopologicalSorter
from pathlib import Path

import bidtrail


def iter_imported_modules(path):
    for node in ast.parse(path.read_text("utf-8")).body:
        if isinstance(node, ast.ImportFrom):
            yield node.module
            yield from (f"{node.module}.{alias.name}" for alias in node.names)


def test_no_circular_imports():
    package = Path(bidtrail.__file__).parent
    import_graph = {
        ".".join(path.relative_to(package.parent).with_suffix("").parts): set(
            iter_imported_modules(path)
        )
        for path in package.rglob("*.py")
    }
    assert "bidtrail.plans.service" in list(
        TopologicalSorter(import_graph).static_order()
    )
