"""Table schemas and constraints.

Parquet enforces neither ``NOT NULL`` nor key constraints, so they are declared here and validated
by the loading operators before anything is written.
"""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class ColumnSpec:
    """A column with its SQL type in lower case, such as ``decimal(12,2)`` or ``varchar(50)``."""

    name: str
    sql_type: str
    required: bool = False

    @property
    def max_length(self) -> int | None:
        """The maximum length in characters of a ``char`` or ``varchar`` column."""
        match = re.fullmatch(r"(?:var)?char\((\d+)\)", self.sql_type)
        return int(match[1]) if match else None

    @property
    def family(self) -> str:
        """The base type, without precision or length."""
        return (
            "string" if self.max_length is not None else self.sql_type.partition("(")[0]
        )


@dataclass(frozen=True)
class TableSpec:
    """A table schema: ordered columns, with optional key and partition column names."""

    columns: tuple[ColumnSpec, ...]
    key: str | None = None
    partitioned_by: str | None = None

    @classmethod
    def of(
        cls, *columns: str, key: str | None = None, partitioned_by: str | None = None
    ) -> "TableSpec":
        """A spec from column declarations such as ``amount decimal(12,2) not null``."""
        definitions = (column.split(maxsplit=1) for column in columns)
        column_specs = tuple(
            ColumnSpec(
                name, type_ddl.removesuffix(" not null"), type_ddl.endswith(" not null")
            )
            for name, type_ddl in definitions
        )
        return cls(column_specs, key, partitioned_by)

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def value_names(self) -> list[str]:
        return [name for name in self.names if name != self.key]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column.name}` {column.sql_type}" for column in self.columns
        )

    def only(self, *names: str) -> "TableSpec":
        """Return a spec with only the named columns, in schema order."""
        columns = tuple(column for column in self.columns if column.name in names)
        return TableSpec(columns, self.key if self.key in names else None)
