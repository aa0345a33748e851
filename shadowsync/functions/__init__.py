"""Column-expression helpers shared by the operators.

Everything here returns Spark SQL expression text or ``Column`` objects built
from built-in functions, so the work stays inside the JVM.
"""
