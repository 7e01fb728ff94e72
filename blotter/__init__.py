"""Incident analytics on Spark.

Spark DataFrame jobs that curate police incident exports (versioned rows,
dirty text, landed CSV files) and answer the questions asked of them:
counts by type, place and time, spatial clusters, and incident-type
classifiers.  Every job takes a SparkSession and a folder of tables and
returns a DataFrame; nothing is collected to the driver except model-sized
results (cluster centres, dictionaries, scores).

Sub-packages:

* ``sources``   -- table schemas and readers, landed CSV parsing, CSV folders
* ``functions`` -- column expressions: time parsing, populations, encodings
* ``operators`` -- reusable DataFrame operators: versions, counts, sampling,
                   features, sketches, silhouette, versioned tables
* ``plans``     -- the jobs, one function per question, ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming jobs over the export
"""

__version__ = "0.1.0"
