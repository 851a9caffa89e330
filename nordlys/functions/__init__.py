"""Column builders: pure Spark expressions, evaluated inside whole-stage code generation."""
