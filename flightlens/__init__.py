"""flightlens: airline on-time analytics as Spark DataFrame jobs.

The package turns yearly on-time delivery files (or any DataFrame with the same
29 text fields) into reports: carrier punctuality, airport taxi times,
cancellation reasons, traffic, data-quality checks, incremental loads,
route-network analytics, models and streaming views.

Layout:

* ``schema``     -- the 29-field layout, raw and typed schemas, taxi bindings.
* ``functions``  -- column expressions (text validation, on-time flag, clock times).
* ``sources``    -- readers and writers (yearly scans, raw lines, CSV, report sinks).
* ``operators``  -- reusable DataFrame-to-DataFrame building blocks.
* ``plans``      -- the queries, each a function of ``(spark, folder)``.
* ``streaming``  -- Structured Streaming versions of the running reports.
"""

__version__ = "0.1.0"
