"""paylake: Spark jobs that turn landed payment data into trusted tables.

The package is organised by what the code touches:

* ``functions`` - reusable ``Column`` builders (parsing, rounding, patterns).
* ``sources``   - readers for the landed tables and the JSON feed.
* ``operators`` - DataFrame-to-DataFrame transforms (cleaning, repair, marts,
  quality checks, privacy, monitoring, text).
* ``plans``     - end-to-end jobs that read a table folder and run operators.
* ``streaming`` - Structured Streaming forms of the feed and metric jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
