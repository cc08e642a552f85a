"""Column expressions: parsing, fingerprints and the business rules of the warehouse."""
