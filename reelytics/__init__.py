"""Film-rental analytics on Spark.

Reports over the eleven film-rental tables (films, categories, actors,
copies, rentals, payments, renters, addresses, cities), written as lazy
DataFrame plans, plus the batch and streaming jobs that load, clean and
keep them current.  See ``reelytics.jobs`` for one runnable function per
report and ``reelytics.plans`` for the parameterised reports.
"""

from .sources.tables import MissingInputError, RentalTables

__all__ = ["MissingInputError", "RentalTables"]
