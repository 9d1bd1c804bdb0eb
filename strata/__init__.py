"""strata: a Spark-native medallion pipeline for online-shop sales data.

Raw landing files flow through three layers:

* bronze -- append-only copies of the landing files, ingested incrementally
  with a stored schema and a ``_rescued_data`` column for values that do not fit;
* silver -- cleaned, typed tables, rewritten whole on every run;
* gold   -- a star schema: a type 1 customer dimension, a type 2 product
  dimension and an order fact table, maintained by keyed upserts.

Everything is expressed with the DataFrame / SQL / Structured Streaming APIs so
that Catalyst plans the work; see ``strata.plans`` for the jobs a user runs.
"""

__version__ = "0.1.0"
