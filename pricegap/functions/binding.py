"""Let bindings for reusing an intermediate value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark does not eliminate common subexpressions inside array functions, so a parsed document that is used
    in several places, or once per element, would otherwise be reparsed each time.
    """
    return transform(array(value), lambda x: body(x))[0]
