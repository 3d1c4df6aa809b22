"""String cleaning for user-entered and platform-supplied values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring_index,
)

ColumnOrName = Column | str

# Characters with the Unicode White_Space property. Spark's built-in `trim` removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def trim_and_lower(text: ColumnOrName) -> Column:
    """Trim and lowercase a string, for comparing slugs and source names."""
    return lower(trim_whitespace(text))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def non_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def first_non_empty(*columns: ColumnOrName) -> Column:
    """Return the first value that is neither null nor empty, or "" if there is none."""
    return coalesce(*map(non_empty, columns[:-1]), columns[-1], lit(""))


def extract_urn_id(text: ColumnOrName) -> Column:
    """Trim a URN and extract the id after its last colon. Return "" for null."""
    return null_to_empty(substring_index(trim_whitespace(text), ":", -1))


def extract_resource_id(resource_name: ColumnOrName) -> Column:
    """Extract the trailing id from a resource name such as `customers/1/assets/2`. Return "" for null."""
    return null_to_empty(trim_whitespace(substring_index(resource_name, "/", -1)))


def trim_and_unquote(setting: ColumnOrName) -> Column:
    """Trim a user-entered setting and remove one pair of surrounding quotes. Return "" for null."""
    return null_to_empty(
        trim_whitespace(
            regexp_replace(trim_whitespace(setting), r"""(?s)\A(["'])(.*)\1\z""", "$2")
        )
    )
