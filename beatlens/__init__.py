"""beatlens: Spark-native analytics over geolocated crime-incident records.

The package loads raw incident extracts (Parquet tables and CSV text), cleans
them with native Spark expressions, and answers the questions a crime-analysis
team asks of them: busiest months, time-of-day mixes, victim profiles by ZIP
income, distances to police stations, data-quality checks and run-time
statistics of the analysis jobs themselves.

Layout:

* ``functions``  column-level building blocks (date and clock parsing, codes,
  geodesic distance, formatting);
* ``operators``  reusable table-level operators (ranking, joins, set
  differences, sketches, clustering);
* ``sources``    readers and writers (Parquet tables, CSV text, staging);
* ``plans``      the reports, each a function of ``(spark, tables_dir)``;
* ``streaming``  Structured Streaming versions of the incremental reports.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
