"""thermolog: yearly mean daily maximum temperature from raw weather-station
feeds, reconciled across two file layouts, on Spark.

Subpackages:

* ``functions``: column expressions (field access, parsing, tolerance, text).
* ``operators``: DataFrame-to-DataFrame steps (quality rules, yearly mean,
  report shaping, reconciliation).
* ``sources``: landed tables, text scans, stored-series readers and sinks.
* ``plans``: whole jobs over a folder of landed tables, real folders or globs.
* ``streaming``: the yearly means and the layout comparison kept current.
"""
