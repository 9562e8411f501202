"""fourfold: batch analytics on Spark for text, access logs, reviews and sales.

The package is organised as

* ``fourfold.functions`` - Column expressions (tokenisers, log parsing,
  sentiment scoring, exact money);
* ``fourfold.operators`` - ``DataFrame -> DataFrame`` analyses that compose
  with ``DataFrame.transform``;
* ``fourfold.sources`` - readers, writers and data generators;
* ``fourfold.plans`` - whole jobs that read named tables from a folder, run
  the operators and write their outputs;
* ``fourfold.streaming`` - Structured Streaming versions of the running
  counts, with restartable progress.
"""

__version__ = "0.1.0"
