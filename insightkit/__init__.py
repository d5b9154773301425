"""insightkit: retail, community and property analytics as PySpark DataFrame jobs.

Subpackages:

- ``functions``: Column-level helpers (money parsing, rounding, URL and title parsing, statistics).
- ``operators``: reusable DataFrame operators (densify, tie-keeping maxima, first sighting, ratios).
- ``sources``: declared table schemas, export readers and sinks.
- ``plans``: the analytic jobs, one module per workload.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
