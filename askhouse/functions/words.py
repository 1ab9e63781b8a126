"""Word tokenization for titles and HTML bodies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML tags and entities also match, with an empty capture group, so they are skipped in one pass.
_WORD_OR_MARKUP = r"</?[a-z][^<>]*+>|&#?\w++;|([\p{L}\p{N}][\p{L}\p{M}\p{N}+#]*+)"


def words(*columns: str) -> Column:
    """Tokenize the columns into lowercase words, preserving order. Nulls yield no words."""
    matches = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *columns)), F.lit(_WORD_OR_MARKUP), 1
    )
    return F.array_remove(matches, "")
