"""meteostar: a Spark-native weather-observation warehouse.

The package turns archived current-weather API responses into a star schema
(city dimension, calendar dimension, weather fact), loads it insert-only in
batches or from a stream, checks its integrity, keeps an audit log, and
answers temperature, rain, wind, operations and storage questions.

Layout:

* ``functions``  column expressions (calendar, epoch, text, decimals)
* ``sources``    table I/O, the API poller, JDBC, warehouse storage
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      jobs that compose operators over a folder of tables
* ``streaming``  Structured Streaming versions of the load and monitors
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
