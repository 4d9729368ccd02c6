"""logsieve: ingest tagged, mixed-format application logs from an object store
into one typed Spark DataFrame.

Every object in the store may carry a user-metadata tag naming the loader that
decodes it.  logsieve catalogues the objects, routes each one to its loader,
decodes all records with native Spark expressions and returns one six-column
log table (Date, Time, Action, Role, ActionID, Description) that can be
queried with the DataFrame API or Spark SQL.
"""

from logsieve.sources.store import LogStore, open_store

__all__ = ["LogStore", "open_store"]
