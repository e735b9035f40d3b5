"""Column expressions for numbers, text, time, bit strings and window functions.

A ``str`` argument is a SQL expression, usually just a column name. Every ``Column`` operation is a
round trip to the JVM, so commonly used expressions are each passed as a single SQL string. This
reduces planning time, which matters most in streaming, where every micro-batch is planned.
"""
