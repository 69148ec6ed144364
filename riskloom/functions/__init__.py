"""Row-level rules, written as Spark SQL expressions."""
