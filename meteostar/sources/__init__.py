"""Table I/O: input tables, warehouse storage, the weather API and JDBC stores."""
