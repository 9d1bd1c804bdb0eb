"""One configuration object names every path and table of a lake."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from strata.session import new_run_dir

DATASETS = ("orders", "customers", "products", "regions")


def utc(year: int, month: int, day: int) -> datetime:
    return datetime(year, month, day, tzinfo=timezone.utc)


# Default customer load schedule: rows landed before the cutoff form the first
# load (as of the cutoff); everything landed since forms the second load.
FIRST_LOAD_CUTOFF = utc(2024, 1, 1)
SECOND_LOAD_AS_OF = utc(2025, 3, 1)
OPEN_END = utc(9999, 1, 1)


@dataclass(frozen=True)
class LakeConfig:
    """Paths and catalog names of one lake.

    ``root`` holds every layer: ``landing/<dataset>`` (incoming files),
    ``bronze/<dataset>`` (append-only raw tables), ``silver/<dataset>``,
    ``gold/<table>`` and ``state/`` (schema stores, stream checkpoints).
    Tables are registered as ``<layer schema>.<name>`` in the session catalog.
    """

    root: str
    bronze_schema: str = "bronze"
    silver_schema: str = "silver"
    gold_schema: str = "gold"
    datasets: tuple[str, ...] = DATASETS
    # Type 1 customer loads: (landed before, as_of) pairs, oldest first; each
    # load takes the silver rows landed since the previous cutoff.
    customer_loads: tuple[tuple[datetime, datetime], ...] = field(
        default=((FIRST_LOAD_CUTOFF, FIRST_LOAD_CUTOFF), (OPEN_END, SECOND_LOAD_AS_OF))
    )

    @classmethod
    def fresh(cls, spark: SparkSession, job: str, **kwargs) -> LakeConfig:
        """A lake in a new folder below the session's shared work root, with catalog schemas of its own."""
        root = new_run_dir(spark, job)
        run = root.rsplit("-", 1)[-1]
        names = {f"{layer}_schema": f"{layer}_{run}" for layer in ("bronze", "silver", "gold")}
        return cls(root=root, **(names | kwargs))

    def landing(self, dataset: str) -> str:
        return f"{self.root}/landing/{dataset}"

    def bronze(self, dataset: str) -> str:
        return f"{self.root}/bronze/{dataset}"

    def silver(self, dataset: str) -> str:
        return f"{self.root}/silver/{dataset}"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def quarantine(self, dataset: str) -> str:
        return f"{self.root}/bronze/quarantine_{dataset}"

    def schema_store(self, dataset: str) -> str:
        return f"{self.root}/state/schemas/{dataset}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/state/checkpoints/{name}"

    def bronze_table(self, dataset: str) -> str:
        return f"{self.bronze_schema}.{dataset}"

    def silver_table(self, dataset: str) -> str:
        return f"{self.silver_schema}.{dataset}"

    def gold_table(self, table: str) -> str:
        return f"{self.gold_schema}.{table}"
