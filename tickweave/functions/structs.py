"""Column expressions for structs."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline


def flatten_struct(struct: Column) -> Column:
    """Expand a struct's fields into columns, evaluating the struct exactly once per row.

    With ``select("struct.*")``, Catalyst inlines the struct expression into every pushed-down
    filter, which repeats any JSON parsing. A generator acts as a barrier to predicate pushdown.
    """
    return inline(array(struct))
