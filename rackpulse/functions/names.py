"""Server name normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, when

_LOWERCASE_ASCII_PATTERN = r"^[!-@\[-~]*+\z"


def clean_name(name: Column) -> Column:
    """Lowercase the name and remove ASCII whitespace. Other Unicode whitespace is preserved.

    Most names are already normalized, and checking for that is cheaper than rewriting them.
    """
    return when(name.rlike(_LOWERCASE_ASCII_PATTERN), name).otherwise(
        lower(regexp_replace(name, r"\s+", ""))
    )


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null, since CSV cannot distinguish them from missing values."""
    return when(text != "", text)
