"""meterflow: meter-reading and alert analytics on Spark DataFrames and streams.

The package is organised by role:

* ``meterflow.functions`` -- column expressions (date parsing, decimal casts,
  validators, alert-line and JSON message codecs).
* ``meterflow.operators`` -- ``DataFrame -> DataFrame`` steps that compose with
  ``DataFrame.transform``; the same step serves batch and streaming input
  unless its docstring says otherwise.
* ``meterflow.sources`` / ``meterflow.sinks`` -- readers and writers for CSV
  exports, landed topic tables, Kafka, JDBC and keyed tables.
* ``meterflow.plans`` -- batch jobs and reports that read a folder of tables.
* ``meterflow.streaming`` -- Structured Streaming jobs.
"""

__version__ = "0.1.0"
