"""Checkpointed Structured Streaming jobs over landed topic files.

* :mod:`vigil.streaming.sources`   - file and broker streams, copy removal;
* :mod:`vigil.streaming.rewards`   - per-order rewards with state, balance table;
* :mod:`vigil.streaming.ingest`    - typed and rejects tables;
* :mod:`vigil.streaming.watchlist` - the watchlist table from its changelog;
* :mod:`vigil.streaming.alerts`    - exact closed-window alerts, live lookups,
  and a watermark-based variant;
* :mod:`vigil.streaming.topics`    - jobs from topic to topic;
* :mod:`vigil.streaming.audit`     - row counts of each stage of a running job;
* :mod:`vigil.streaming.state`     - per-micro-batch state tables.
"""
