"""orderlake: Spark jobs that turn raw marketplace order exports into nested
order documents and compute order KPIs over them.

Subpackages:

* ``sources``   -- readers for the five raw tables and the document store.
* ``functions`` -- column-level cleaning and parsing expressions.
* ``operators`` -- DataFrame -> DataFrame steps: joins, nesting, KPIs,
  analytics, data-quality checks, sketches and models.
* ``plans``     -- end-to-end jobs (reload the store, dashboard, merges).
* ``streaming`` -- Structured Streaming versions of the load and KPIs.
"""

from orderlake.schemas import DOCUMENT_SCHEMA, RAW_SCHEMAS

__all__ = ["DOCUMENT_SCHEMA", "RAW_SCHEMAS"]
