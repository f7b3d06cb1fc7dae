"""lumenline: back-office data jobs of a lighting supplier, expressed as Spark DataFrame plans.

The library covers four kinds of work:

* weekly point-of-sale (POS) ingestion: conform three retailer feeds, append each
  (vendor, fiscal period) once, find missing weeks and backfill them, also as a
  restartable stream (``lumenline.plans.pos``, ``lumenline.streaming``);
* validated bulk loads of uploaded CSV files (``lumenline.plans.uploads``);
* inquiry reports over items, customers, purchase orders and stock
  (``lumenline.plans.reports``, ``lumenline.plans.inventory``, ``lumenline.plans.purchasing``);
* keyed table maintenance with audit columns (``lumenline.operators.changes`` and the
  maintenance jobs in ``lumenline.plans.maintenance``, ``lumenline.plans.access``,
  ``lumenline.plans.wishlists``).

Every job is a lazy DataFrame plan; reads and writes stay at the edges.
"""

__version__ = "0.1.0"
