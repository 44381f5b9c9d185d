"""Column builders: native Spark expressions that stay inside whole-stage codegen."""
