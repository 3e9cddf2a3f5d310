"""A mapping of tables that plans each table only when it is first asked for."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame


class LazyTables(Mapping):
    """Tables by name, each planned on first access and then reused.

    Planning a DataFrame costs driver time even when nothing runs, so a job that
    reads two tables of a layer should not plan the other twenty."""

    def __init__(self, factories: dict[str, Callable[[], DataFrame]]):
        self._factories = dict(factories)
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._factories[name]()
        return self._built[name]

    def pin(self, name: str, df: DataFrame) -> None:
        """Use `df` (e.g. the stored copy of the table) from now on."""
        self._built[name] = df

    def built(self, name: str) -> DataFrame | None:
        """The table if it was already planned or pinned, else None."""
        return self._built.get(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._factories)

    def __len__(self) -> int:
        return len(self._factories)
