"""ridelake: a Spark-native bronze/silver/gold lakehouse for ride-hailing trip exports.

Raw trip exports land per source in a bronze layer, are cleaned row by row into an
eleven-column silver record, and are merged into one gold trips table. Around that
core sit reusable DataFrame operators (renames, typed parsing, recoding, sentinel
fills, table lifecycle), data-quality reports, gold analytics and Structured
Streaming versions of the loads.

Subpackages:

- ``functions``: ``Column -> Column`` helpers (time parsing, calendar, units, labels).
- ``sources``: CSV, Parquet and catalog readers.
- ``sinks``: table create / replace / rename with failure-safe semantics.
- ``operators``: generic ``DataFrame -> DataFrame`` steps.
- ``plans``: the trip cleaning spec, layer jobs, quality checks and reports.
- ``streaming``: incremental versions of the layer loads.
- ``jobs``: runnable jobs that take ``(spark, data_dir)``.
- ``__main__``: the command line (``python -m ridelake load|stream|report|check|products``).
"""

__version__ = "0.1.0"
