"""Pricing rules as Spark SQL expressions for ``where``, ``selectExpr`` and ``F.expr``.

A SQL string is sent to the JVM in a single call. Building the same rule from ``Column`` operators
takes about fifteen calls per operator, which adds seconds to every job and streaming micro-batch.
"""
