"""Text-processing column expressions shared by operators that run entirely in the JVM."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return F.array_remove(
        F.split(F.coalesce(text, F.lit("")), f"{WHITESPACE_PATTERN}+"), ""
    )


def lower_ascii(text: Column) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def build_named_struct(**fields: Column) -> Column:
    """Build a struct with named fields. Unlike aliases, the names are preserved inside a lambda."""
    return F.named_struct(
        *(arg for name in fields for arg in (F.lit(name), fields[name]))
    )
