"""Table specs that configure how the sync refreshes each replicated table."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from graphlib import TopologicalSorter

from nightload.sources.layouts import Layout

BY_SERVICE = Layout.hashed("service_id")
_DEFAULT_LAYOUT = Layout.hashed("service_id")


@dataclass(frozen=True)
class TableSpec:
    """Configuration for a replicated table, whose first columns are ``service_id`` and ``sync_id``.

    A run's policy determines how much data is re-sent; the spec defines how that applies to the
    table. If the table lacks the columns a policy needs, no rows are deleted. If it also has no
    dates, periods, key or parent, the run is put on hold. All names are lowercase.

    Attributes:
        name: The table's name in the landing area and the warehouse.
        date_columns: Date or timestamp columns. A ``window`` covers a row if any falls within it.
        period_columns: The year and month columns used by the ``year`` and ``month`` policies.
        wrap_year: Whether ``month`` may look back from January to the previous December.
        key: Columns that identify a row within a service. If set, batches are upserted.
        newest_by: Ordering columns for deduplicating a batch by key; the highest value is kept.
        parent: The keyed parent of a table without dates. A ``window`` on the child is evaluated
            against the parent's dates.
        references: Maps the child's foreign key columns to the parent's key columns, where their
            names differ.
        cascade: Whether every parent row is sent with all its children. If so, a run recursively
            deletes the children of each parent row that it deletes or re-sends.
        name_column: For several tables stored as one, the column holding the source table name.
        listed_as: The names of those source tables, as listed by runs.
        layout: The partitioning of a new table. A sync rewrites only the partitions it changes.
            Defaults to ranges of the key or foreign key, or else a hash of ``service_id``.
    """

    name: str
    date_columns: tuple[str, ...] = ()
    period_columns: tuple[str, ...] = ()
    wrap_year: bool = False
    key: tuple[str, ...] = ()
    newest_by: tuple[str, ...] = ()
    parent: "TableSpec | None" = None
    name_column: str | None = None
    layout: Layout = _DEFAULT_LAYOUT
    references: Mapping[str, str] = field(default_factory=dict, hash=False)
    cascade: bool = False
    listed_as: tuple[str, ...] = ()

    def __post_init__(self):
        if sum(map(bool, (self.date_columns, self.period_columns, self.parent))) > 1:
            raise ValueError(
                f"{self.name}: choose one of date_columns, period_columns and parent"
            )
        if len(self.period_columns) not in (0, 2):
            raise ValueError(
                f"{self.name}: period_columns are a year and a month column"
            )
        if self.parent:
            self._check_parent(self.parent)
        elif self.cascade or self.references:
            raise ValueError(f"{self.name}: only a child has references or cascades")
        if self.layout is _DEFAULT_LAYOUT and (key := self.key or self.foreign_key):
            object.__setattr__(self, "layout", Layout.ranged(*self.scope, *key))

    def _check_parent(self, parent: "TableSpec") -> None:
        if not (parent.key and (parent.date_columns or self.cascade)):
            raise ValueError(
                f"{self.name}: its parent needs a key and date_columns, or a cascade"
            )
        if parent.period_columns or (parent.parent and not parent.cascade):
            raise ValueError(
                f"{self.name}: a cascade must start at a top table without periods"
            )
        if self.name_column or parent.name_column:
            raise ValueError(
                f"{self.name}: parents and children can't have a name_column"
            )
        if not set(self.references.values()) <= set(parent.key):
            raise ValueError(
                f"{self.name}: it can only refer to its parent's key {parent.key}"
            )

    @property
    def foreign_key(self) -> tuple[str, ...]:
        """The columns that reference the parent's key, in key order."""
        parent_to_child = {
            parent_col: child_col for child_col, parent_col in self.references.items()
        }
        return (
            tuple(parent_to_child.get(name, name) for name in self.parent.key)
            if self.parent
            else ()
        )

    @property
    def named_columns(self) -> set[str]:
        """The columns required to apply a batch."""
        time_columns = *self.date_columns, *self.period_columns
        return {
            *self.scope,
            *time_columns,
            *self.key,
            *self.newest_by,
            *self.foreign_key,
        }

    @property
    def listed_names(self) -> tuple[str, ...]:
        return self.listed_as or (self.name,)

    @property
    def can_replace_part(self) -> bool:
        """Whether the spec can identify the stored rows that a partial batch replaces."""
        return bool(self.date_columns or self.period_columns or self.key or self.parent)

    @property
    def scope(self) -> list[str]:
        """The columns that limit which rows a single policy may affect."""
        return ["service_id", self.name_column] if self.name_column else ["service_id"]


POS_ITEMS = TableSpec(
    "pos_items",
    date_columns=("sale_date",),
    layout=Layout(split_by=("sale_date",), sort_by=("service_id",), service_buckets=2),
)
ARTICLES = TableSpec(
    "articles",
    date_columns=("created_at", "modified_at"),
    key=("article_id",),
    newest_by=("modified_at",),
)
ARTICLE_KEYS = TableSpec("article_keys", parent=ARTICLES)
PERIOD_BALANCES = TableSpec(
    "period_balances",
    period_columns=("period_year", "period_month"),
    name_column="table_name",
    listed_as=("ledger_balances", "stock_balances"),
    layout=Layout(split_by=("period_year", "period_month"), sort_by=("service_id",)),
)
REPLICATED_TABLES = (POS_ITEMS, ARTICLES, ARTICLE_KEYS, PERIOD_BALANCES)


def sort_by_dependency(specs: Iterable[TableSpec]) -> list[TableSpec]:
    """Sort table specs so that every parent precedes its children."""
    specs_by_name = {spec.name: spec for spec in specs}
    parents = {
        name: spec.parent and spec.parent.name for name, spec in specs_by_name.items()
    }
    return [specs_by_name[name] for name in _topological_sort(parents)]


def parse_table_specs(json_text: str) -> list[TableSpec]:
    """Parse table specs from a JSON array of objects with ``TableSpec`` fields.

    ``parent`` is the name of another table in the array, and ``layout`` is an object of ``Layout``
    fields. Names are case-insensitive.
    """
    entries = {entry["name"]: entry for entry in json.loads(json_text.lower())}
    specs: dict[str, TableSpec] = {}
    for name in _topological_sort(
        {name: entry.get("parent") for name, entry in entries.items()}
    ):
        fields = {
            k: tuple(v) if isinstance(v, list) else v for k, v in entries[name].items()
        }
        if "parent" in fields:
            if fields["parent"] not in specs:
                raise ValueError(
                    f"parent {fields['parent']!r} must be listed with its child"
                )
            fields["parent"] = specs[fields["parent"]]
        if "layout" in fields:
            fields["layout"] = Layout(**fields["layout"])
        specs[name] = TableSpec(**fields)
    return [specs[name] for name in entries]


def _topological_sort(parents: Mapping[str, str | None]) -> list[str]:
    """Return table names in topological order, raising ``ValueError`` on a dependency cycle."""
    graph = TopologicalSorter({name: [parent] for name, parent in parents.items()})
    return [name for name in graph.static_order() if name in parents]
