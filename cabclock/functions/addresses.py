"""The normalized join key for user-entered addresses and geocode replies."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, trim


def address_key(address: Column | str) -> Column:
    """Lowercase, collapse runs of whitespace or ``+`` to one space, and trim; null if empty.

    Addresses are sent to the geocoder with ``+`` for spaces, so both forms share a key.
    Accents and all other characters, including non-breaking spaces, are preserved.
    """
    return nullif(trim(regexp_replace(lower(address), r"[ \t\r\n+]+", " ")), lit(""))
