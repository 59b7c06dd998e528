"""tessera: panel time-series analytics on Spark.

A panel is one row per (entity, period) with numeric measures.  tessera merges
landed feeds of different grain into such a panel, checks and profiles it,
fills its gaps, derives lag and seasonal features, forecasts with per-entity
ARMA-family models and global boosted trees, explains the forecasts and scores
what-if scenarios.  Every operator takes and returns Spark DataFrames, so the
same code serves a few dozen series or millions.

Sub-packages:

* ``tessera.functions``  column expressions (code and date normalisation, safe maths)
* ``tessera.sources``    declared schemas, readers, sinks and the model store
* ``tessera.operators``  DataFrame-in, DataFrame-out operators
* ``tessera.plans``      composed jobs that read feeds and produce reports
* ``tessera.streaming``  incremental versions of the feed roll-ups
"""

from tessera.spec import PanelSpec

__all__ = ["PanelSpec"]
