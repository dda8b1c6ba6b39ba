"""Reusable DataFrame operators.

* :mod:`vigil.operators.watchlist` - changelog to table: snapshot, versions, merge, churn;
* :mod:`vigil.operators.joins`     - size-checked lookup and as-of joins;
* :mod:`vigil.operators.scan`      - skew-safe running aggregates, next and previous rows;
* :mod:`vigil.operators.windows`   - tumbling-window lists, event clock, close rules;
* :mod:`vigil.operators.graph`     - connected components;
* :mod:`vigil.operators.audit`     - row-count taps collected during a run;
* :mod:`vigil.operators.tables`    - stored tables with versions and applied batches.
"""
