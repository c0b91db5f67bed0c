"""pulsegraph: hourly page-view analytics and link-graph ranking on Apache Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``   readers and writers for raw hourly dumps, hourly view text, view
                records, wiki XML page elements and the text exchange formats;
* ``functions`` column expressions (hour from a dump file name, link cleaning,
                integer window scores);
* ``operators`` the building blocks: per-page series frames, anomaly detectors,
                aggregates, link graph, PageRank, k-means, publishing;
* ``plans``     end-to-end jobs that read tables from a folder and return the
                result (optionally writing the job's text outputs);
* ``streaming`` Structured Streaming jobs that ingest dumps as they land.
"""

__version__ = "0.1.0"
