"""Scalar SQL expression builders.

Each function takes column names or SQL expressions and returns a Spark SQL expression for use in
`selectExpr`, `where`, `F.expr` or `operators.columns.derive`. The expressions use only built-in
functions, so they run in generated JVM code, and a long polynomial is sent to Spark in one call.
"""
