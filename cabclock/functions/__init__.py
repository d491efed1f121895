"""Column expressions. All are built-in Spark expressions and run in the JVM.

The larger ones are written as SQL strings: Spark parses those in one call, whereas every
``Column`` operator is a separate round trip between Python and the JVM.
"""
