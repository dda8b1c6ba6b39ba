"""Batch jobs over a folder of landed topic tables.

Every job is a function ``job(spark, base, **parameters) -> DataFrame`` where
``base`` holds ``visit_log``, ``order_log`` and ``watchlist_log``.  Modules:

* :mod:`vigil.plans.ingest`   - typed tables, rejects, compaction, re-publishing,
  re-send detection, key mismatches;
* :mod:`vigil.plans.rewards`  - rewards, running totals, balances, merges, reports;
* :mod:`vigil.plans.alerts`   - location alerts and their summaries;
* :mod:`vigil.plans.watch`    - watchlist tables and visit analytics;
* :mod:`vigil.plans.geo`      - distance jobs (neighbours, near misses, travel speed);
* :mod:`vigil.plans.contacts` - contact clusters and per-partition clocks.

Each module keeps the SQL stating its jobs' results (DuckDB, over the same
tables) as constants beside the code; the tests compare the two.
"""
