"""Graph specs: how one source table is cut into node and edge datasets.

A node dataset is one label: a key column (an existing column, or a hash of
several columns) plus property columns. An edge dataset is one
(source label, type, target label) triple: two key columns taken from the
same source row plus property columns. Ids are scoped by label, so
``Person`` 1 and ``Job`` 1 are different nodes.

Directory names follow the importer layout: ``node_<Label>`` and
``rel_<Source>_<TYPE>_<Target>``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SpecError(ValueError):
    """A graph spec that cannot be exported as given."""


class StaleRootError(SpecError):
    """A bundle root that holds datasets the graph does not define."""


@dataclass(frozen=True)
class NodeSpec:
    """One node label.

    ``key`` names the id column. When ``key_parts`` is given, the id is not
    read from the source but computed as the SHA-256 hex of those columns
    (see :func:`tablegraph.functions.keys.hash_key`) and stored under ``key``.
    """

    label: str
    key: str
    properties: tuple[str, ...] = ()
    key_parts: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "properties", tuple(self.properties))
        if self.key_parts is not None:
            object.__setattr__(self, "key_parts", tuple(self.key_parts))

    @property
    def dataset(self) -> str:
        return f"node_{self.label}"


@dataclass(frozen=True)
class EdgeSpec:
    """One edge type between two labels, one edge per source row."""

    source_label: str
    source_key: str
    rel_type: str
    target_label: str
    target_key: str
    properties: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "properties", tuple(self.properties))

    @property
    def dataset(self) -> str:
        return f"rel_{self.source_label}_{self.rel_type}_{self.target_label}"


@dataclass(frozen=True)
class GraphSpec:
    """All node and edge datasets cut from one source table."""

    nodes: tuple[NodeSpec, ...] = field(default_factory=tuple)
    edges: tuple[EdgeSpec, ...] = field(default_factory=tuple)

    def __post_init__(self) -> None:
        object.__setattr__(self, "nodes", tuple(self.nodes))
        object.__setattr__(self, "edges", tuple(self.edges))

    @property
    def datasets(self) -> list[str]:
        return [n.dataset for n in self.nodes] + [e.dataset for e in self.edges]

    def problems(self, columns: list[str],
                 other_labels: tuple[str, ...] = ()) -> list[tuple[str, str]]:
        """List ``(dataset, problem)`` pairs for a source with ``columns``.

        Checks that every named column exists (case-insensitively), that
        edge ends refer to declared labels (here or in ``other_labels``,
        labels the same graph cuts from other sources), and that no two
        datasets share a directory name.
        """
        known = {c.lower() for c in columns}
        hashed = {n.key.lower() for n in self.nodes if n.key_parts is not None}
        found: list[tuple[str, str]] = []
        for n in self.nodes:
            names = list(n.key_parts) if n.key_parts is not None else [n.key]
            for c in names + list(n.properties):
                if c.lower() not in known:
                    found.append((n.dataset, f"unknown column {c}"))
        labels = {n.label for n in self.nodes} | set(other_labels)
        for e in self.edges:
            for c in (e.source_key, e.target_key):
                if c.lower() not in known and c.lower() not in hashed:
                    found.append((e.dataset, f"unknown column {c}"))
            for c in e.properties:
                if c.lower() not in known:
                    found.append((e.dataset, f"unknown column {c}"))
            for lab in (e.source_label, e.target_label):
                if lab not in labels:
                    found.append((e.dataset, f"undeclared label {lab}"))
        seen: dict[str, int] = {}
        for d in self.datasets:
            seen[d] = seen.get(d, 0) + 1
        for d, k in seen.items():
            if k > 1:
                found.append((d, "directory collision"))
        return found

    def validate(self, columns: list[str], other_labels: tuple[str, ...] = ()) -> None:
        """Raise :class:`SpecError` naming every problem, before any file is touched."""
        found = self.problems(columns, other_labels)
        if found:
            raise SpecError("; ".join(f"{d}: {p}" for d, p in found))


def resolve(df: DataFrame, name: str) -> str:
    """The schema's spelling of ``name``, matched case-insensitively."""
    for c in df.columns:
        if c == name:
            return c
    matches = [c for c in df.columns if c.lower() == name.lower()]
    if len(matches) == 1:
        return matches[0]
    if not matches:
        raise SpecError(f"unknown column {name}")
    raise SpecError(f"ambiguous column {name}: {matches}")


def col_of(df: DataFrame, name: str) -> Column:
    """A column reference that survives dots and odd characters in the name."""
    real = resolve(df, name)
    return F.col("`" + real.replace("`", "``") + "`")
