"""Column roles for panel data (dated records per entity)."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

FOLD = "fold"
PREDICTION = "prediction"


@dataclass(frozen=True)
class Panel:
    """Names of the columns that identify and order records.

    An entity's *history* is its rows ordered by the date column ``time``, with the integer ``sequence`` as tiebreaker.
    ``key``, ``time`` and ``sequence`` must not be null. ``label`` is the binary (0/1) target, if present.
    """

    key: str = "customer_id"
    time: str = "s_2"
    sequence: str = "row_id"
    label: str = "target"

    @property
    def identity(self) -> list[str]:
        return [self.sequence, self.key, self.time]

    @property
    def oldest_first(self) -> list[Column]:
        return [F.asc(self.time), F.asc(self.sequence)]

    @property
    def latest_first(self) -> list[Column]:
        return [F.desc(self.time), F.desc(self.sequence)]


STATEMENTS = Panel()


@dataclass(frozen=True)
class Roles:
    """A panel's measure columns in schema order, with their categorical and text subsets."""

    measures: Sequence[str]
    categorical: Sequence[str] = ()
    text: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        schema: StructType,
        categorical: Collection[str] = (),
        dropped: Collection[str] = (),
        panel: Panel = STATEMENTS,
    ) -> Roles:
        """Infer roles from a schema. A column is categorical if listed, string-typed or tagged so in its metadata."""
        fields = [
            field
            for field in schema
            if field.name not in {*panel.identity, panel.label, *dropped}
        ]
        text_cols = [
            field.name for field in fields if isinstance(field.dataType, StringType)
        ]
        tagged_cols = [
            field.name
            for field in fields
            if field.metadata.get("role") == "categorical"
        ]
        measures = [field.name for field in fields]
        return cls(
            measures,
            [
                name
                for name in measures
                if name in {*categorical, *text_cols, *tagged_cols}
            ],
            text_cols,
        )

    @property
    def continuous(self) -> list[str]:
        return [name for name in self.measures if name not in self.categorical]

    @property
    def numeric(self) -> list[str]:
        return [name for name in self.measures if name not in self.text]


def group_by_family(measures: Iterable[str]) -> dict[str, list[str]]:
    """Group measures by family, the column name prefix before the first underscore."""
    families: dict[str, list[str]] = {}
    for name in measures:
        families.setdefault(name.partition("_")[0], []).append(name)
    return families
