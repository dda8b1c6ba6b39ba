"""vigil: keyed event-log analytics on Apache Spark.

Batch and Structured Streaming jobs over three landed broker topics:

* ``visit_log``     - person-location visits (event time in the payload),
* ``order_log``     - customer orders,
* ``watchlist_log`` - a changelog of watched (suspicious) locations.

The jobs decode and validate the raw records, keep the watchlist as a
table (snapshot, versions, live), raise location alerts over event-time
tumbling windows, and compute exact per-order rewards with running
customer totals.  Everything is expressed with DataFrame operations so
that Catalyst plans it; Python runs only inside the stateful streaming
operators.

Subpackages:

* :mod:`vigil.sources`   - reading, decoding and encoding topic records,
* :mod:`vigil.functions` - ``Column`` helpers (ids, distance, time, money),
* :mod:`vigil.operators` - reusable DataFrame operators,
* :mod:`vigil.plans`     - end-to-end batch jobs,
* :mod:`vigil.streaming` - checkpointed Structured Streaming jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
