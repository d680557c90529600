"""orchard: analytics jobs for ratings, graphs, telemetry, Q&A dumps, logs and streams on Spark.

The package is organised by role:

* ``orchard.sources``   turn raw tables, text files and line dumps into typed DataFrames;
* ``orchard.functions`` small reusable column expressions (exact rounding, token rules);
* ``orchard.operators`` DataFrame -> DataFrame analyses, one module per domain;
* ``orchard.streaming`` Structured Streaming jobs over the same parsers;
* ``orchard.plans``     ready-to-run jobs that bind a data folder's tables to the operators.

Operators never create sessions, print or collect; they return lazy DataFrames so that
Catalyst can prune, push down and fuse them with whatever the caller does next.
"""

__version__ = "0.1.0"
