"""squall: coastal weather-station analytics and storm prediction on Apache Spark.

The package turns raw station archives, storm reports, live snapshots and
feature messages into cleaned readings, daily profiles, anomaly bands,
labelled training sets, tree-ensemble models and streaming predictions.

Layout:

- ``sources``    scans of the landed tables and raw text (archives, snapshots,
                 storm reports, message logs)
- ``functions``  Column-level helpers (time parts, sentinel masks, number
                 parsing, JSON encoding)
- ``operators``  DataFrame -> DataFrame building blocks (cleaning, profiles,
                 time series, labelling, sampling, models, metrics)
- ``streaming``  Structured Streaming producers and consumers
- ``plans``      end-to-end jobs that read a data folder and return a result
"""

__version__ = "0.1.0"
