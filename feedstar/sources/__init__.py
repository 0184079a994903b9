"""Reading and writing storage: input tables, feeds, staging and the warehouse."""
