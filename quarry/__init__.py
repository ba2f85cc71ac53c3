"""quarry: batch analytics on Spark DataFrames.

The package is organised by what each layer owns:

* ``sources``   - readers, writers, file layout, JDBC and warehouse tables
* ``operators`` - reusable DataFrame -> DataFrame building blocks (joins,
  aggregates, cleaning)
* ``functions`` - Column helpers and vectorised (pandas) user functions
* ``plans``     - finished analyses: trips and ride-sharing, workforce, film
  and vehicle catalogues, price series
* ``streaming`` - the incremental (Structured Streaming) forms of the trip
  analyses
* ``jobs``      - ``spark-submit`` entry points
* ``queries``   - one callable per named query, taking ``(spark, base_path)``

Every operator stays lazy: it returns a DataFrame and leaves the action to the
caller, so Catalyst can push filters and projections into the scans.
"""

__version__ = "0.1.0"
