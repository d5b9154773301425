"""Column-level functions built from Spark SQL expressions, so they stay inside whole-stage codegen."""
