"""Column expressions shared by the operators that avoid Python UDFs."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform, translate


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so lambdas don't recompute it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
