"""The axes of a panel: entity key columns and the period column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PanelSpec:
    """Names the entity keys and the period of a panel.

    Every series operator partitions by ``keys`` and orders by ``period``, so
    all window stages of one plan share a single exchange on the keys.
    """

    keys: tuple[str, ...] = ("region",)
    period: str = "month"

    @property
    def key_cols(self) -> list[Column]:
        return [F.col(k) for k in self.keys]

    @property
    def columns(self) -> list[str]:
        return [*self.keys, self.period]

    def ordered(self) -> WindowSpec:
        """Rows of one entity in period order (running frames by default)."""
        return Window.partitionBy(*self.keys).orderBy(self.period)

    def reversed(self) -> WindowSpec:
        """Rows of one entity in reverse period order."""
        return Window.partitionBy(*self.keys).orderBy(F.col(self.period).desc())

    def entity(self) -> WindowSpec:
        """All rows of one entity, unordered (whole-partition frame)."""
        return Window.partitionBy(*self.keys)


PANEL = PanelSpec()
