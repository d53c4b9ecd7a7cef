"""slumpline: ready-mix concrete master-data migration on Spark.

The package turns customer exports (wide mix sheets, material sheets, XML item
documents, item-master tables) into one staging model, cleans and validates it,
loads it into a normalized catalog and reconciles the result, for many
customers (tenants) at once.  Every operator is a DataFrame -> DataFrame
function; the job functions in ``slumpline.plans`` bind them to stored tables.
"""

__all__ = ["session"]
