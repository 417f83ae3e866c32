"""marketfeed: a Spark engine for a 24-hour market ticker feed.

The feed fetches JSON snapshots of every trading pair, archives them by date,
publishes one message per ticker to a topic, and loads the decoded tickers
into a typed history table.  Every step is a DataFrame transform that runs
the same way on a batch DataFrame and on a Structured Streaming one, so the
archive replay, the streaming consumer and the analytics over the history all
share one decoding and one set of rules.
"""

import sys

try:
    # Functions handed to executors (pandas group functions, batch sinks) are
    # shipped by value, so executors need not have the package installed.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
