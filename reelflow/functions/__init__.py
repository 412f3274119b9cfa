"""Column expressions: pure ``Column -> Column`` building blocks.

Everything here compiles to JVM expressions (built-in functions and
higher-order array functions), so no row leaves the JVM.
"""
