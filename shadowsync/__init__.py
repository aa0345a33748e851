"""shadowsync: change-data-capture replication and table verification on Spark.

Two families of jobs, both expressed as DataFrame plans:

* replication -- decode landed change-feed deliveries, admit or dead-letter
  each request, fold the admitted row changes into keyed *shadow* tables and
  reconcile constrained *target* tables with them, tracking watermarks;
* verification -- compare two copies of a set of databases by table list,
  column definition and keyed row, then report, re-check and repair the
  differences.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
