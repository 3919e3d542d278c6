"""Column roles and feature layout.

Roles come from a role table ``(column_name, role, list_pos, high_cardinality)`` with
roles ``label_source``, ``excluded``, ``categorical`` and ``numeric``. Names match
exactly; a table column no list names is excluded, a listed column the table lacks
is ignored. Features are the present categoricals in list order, then the present
numerics in list order. The role table is configuration (one row per column name),
so it is read once to build projections.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devicelens import presets

_ROLE_SCHEMA = "column_name string, role string, high_cardinality boolean"


@dataclass(frozen=True)
class ColumnRoles:
    """Ordered role lists, already restricted to the columns present in a table."""

    label_source: tuple[str, ...]
    excluded: tuple[str, ...]
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    high_cardinality: frozenset[str]
    listed: dict  # column name -> (role, high_cardinality) for every listed name

    @classmethod
    def from_table(cls, role_lists: DataFrame, columns: list[str]) -> "ColumnRoles":
        rows = role_lists.select(
            "column_name", "role", "list_pos", "high_cardinality"
        ).collect()
        present = set(columns)
        by_role: dict[str, list] = {}
        listed = {}
        for r in rows:
            listed[r["column_name"]] = (r["role"], bool(r["high_cardinality"]))
            if r["column_name"] in present:
                by_role.setdefault(r["role"], []).append((r["list_pos"], r["column_name"]))

        def ordered(role: str) -> tuple[str, ...]:
            return tuple(name for _, name in sorted(by_role.get(role, [])))

        cats = ordered("categorical")
        return cls(
            label_source=ordered("label_source"),
            excluded=ordered("excluded"),
            categorical=cats,
            numeric=ordered("numeric"),
            high_cardinality=frozenset(c for c in cats if listed[c][1]),
            listed=listed,
        )

    @property
    def features(self) -> tuple[str, ...]:
        return self.categorical + self.numeric

    def role_of(self, column: str) -> str:
        return self.listed.get(column, ("excluded", False))[0]

    def require_features(self) -> "ColumnRoles":
        if not self.features:
            raise ValueError("no categorical or numeric feature column is present")
        return self


def roles_for(packets: DataFrame, role_lists: DataFrame) -> ColumnRoles:
    return ColumnRoles.from_table(role_lists, packets.columns)


def _spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def detect_entity_column(
    columns: list[str], hints: tuple[str, ...] = presets.ENTITY_COLUMN_HINTS
) -> str | None:
    """First column whose lower-cased name contains one of ``hints``."""
    for c in columns:
        low = c.lower()
        if any(h in low for h in hints):
            return c
    return None


def entity_column_report(packets: DataFrame) -> DataFrame:
    """One row: the detected device column, and the manifest's variant without 'name'."""
    cols = packets.columns
    row = (
        detect_entity_column(cols, presets.ENTITY_COLUMN_HINTS),
        detect_entity_column(cols, presets.MANIFEST_COLUMN_HINTS),
    )
    return _spark_of(packets).createDataFrame(
        [row], "column_name string, manifest_column string"
    )


def column_roles(packets: DataFrame, role_lists: DataFrame) -> DataFrame:
    """One row per table column: its role (label_source reported as 'label') and flag."""
    roles = roles_for(packets, role_lists)
    rows = []
    for c in packets.columns:
        role = roles.role_of(c)
        high = role == "categorical" and c in roles.high_cardinality
        rows.append((c, "label" if role == "label_source" else role, high))
    return _spark_of(packets).createDataFrame(rows, _ROLE_SCHEMA)


def select_features(packets: DataFrame, role_lists: DataFrame) -> DataFrame:
    """Feature order: present categoricals by list position, then present numerics."""
    roles = roles_for(packets, role_lists).require_features()
    rows = [(c, i, "categorical") for i, c in enumerate(roles.categorical)]
    rows += [(c, len(roles.categorical) + i, "numeric") for i, c in enumerate(roles.numeric)]
    return _spark_of(packets).createDataFrame(
        rows, "column_name string, position int, kind string"
    )


def feature_index(packets: DataFrame, role_lists: DataFrame) -> DataFrame:
    """Each feature's position in the table and in the packed categoricals-first layout."""
    roles = roles_for(packets, role_lists)
    table_pos = {c: i for i, c in enumerate(packets.columns)}
    rows = [
        (c, "categorical" if i < len(roles.categorical) else "numeric", table_pos[c], i)
        for i, c in enumerate(roles.features)
    ]
    return _spark_of(packets).createDataFrame(
        rows, "column_name string, kind string, table_position int, packed_position int"
    )


def typed_table_roles(
    table: DataFrame, target: str, categorical_flags: dict[str, bool]
) -> DataFrame:
    """Roles of a typed table: flagged columns are categorical, the rest numeric.

    ``categorical_flags`` names every feature column (others are left out); positions
    are 0-based among features in table order. The target gets a row with nulls.
    """
    rows = []
    pos = 0
    for c in table.columns:
        if c == target or c not in categorical_flags:
            continue
        rows.append((c, bool(categorical_flags[c]), pos))
        pos += 1
    rows.append((target, None, None))
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType()),
            T.StructField("is_categorical", T.BooleanType()),
            T.StructField("position", T.IntegerType()),
        ]
    )
    return _spark_of(table).createDataFrame(rows, schema)
