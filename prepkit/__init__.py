"""prepkit: everyday data-preparation jobs expressed as Spark DataFrame plans.

The package is organised by role:

* ``functions`` - column expressions (tokenizers, great-circle distance, time parsing,
  JSON checks, code normalisation) that stay inside Spark's generated code.
* ``operators`` - lazy ``DataFrame -> DataFrame`` building blocks for rides, purchases,
  accounts, baskets, text, feed responses and delivered files.
* ``sources`` / ``sinks`` - readers and writers with explicit save modes.
* ``plans`` - end-to-end batch jobs and the named queries over a folder of tables.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
