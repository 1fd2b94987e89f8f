"""Reports as functions of a ``RentalTables`` set, returning lazy DataFrames."""
