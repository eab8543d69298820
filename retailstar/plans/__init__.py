"""Jobs built from the operators: the warehouse store, the star-schema loads, the
reports and dashboard datasets, and their publication."""
