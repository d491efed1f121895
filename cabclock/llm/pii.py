"""Replacing personal data by format-preserving pseudonyms, in built-in functions only."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from cabclock.llm.feistel import Cipher, let
from cabclock.llm.pii_formats import PII_TYPES, PiiType, replace_matches

PII_TYPE_NAMES = tuple(kind.name for kind in PII_TYPES)

# Every match of every kind contains one of these, and most prose has none.
_PREFILTER_PATTERN = r"[\d@]|A[KS]IA"


def pseudonymise(
    docs: DataFrame,
    key: str,
    kinds: Sequence[str] = PII_TYPE_NAMES,
    inverse: bool = False,
) -> DataFrame:
    """Replace the personal data in ``text`` by keyed pseudonyms of the same format and length.

    Card and account numbers must pass their checksums, and dates, social security numbers, phone
    numbers and IP addresses must be possible; what fails is left as it is. Under one ``key`` equal
    values get equal pseudonyms and different values different ones, in any document and any run,
    without a shuffle. ``inverse`` turns pseudonyms back. Whoever has the key can do so, and it is
    part of the query plan, so guard event logs as you guard the key.

    Adds ``n_replaced``, and ``replaced`` with the ``kind`` and ``pseudonym`` of each value. Columns
    of those names are overwritten and all others pass through. Every row is handled on its own,
    whatever its id and however long its text. A null text stays null, with nothing replaced, and no
    rows give no rows.
    """
    if not key:
        raise ValueError("A key is required")
    if not kinds or set(kinds) - set(PII_TYPE_NAMES):
        raise ValueError(f"kinds must be some of {PII_TYPE_NAMES}")
    chosen = [kind for kind in PII_TYPES if kind.name in kinds]
    pattern = "|".join(f"(?:{kind.pattern})" for kind in chosen)
    text = col("text")

    def outcome(findings: Column) -> Column:
        shown = transform(
            findings, lambda each: coalesce(each["pseudonym"], each["value"])
        )
        valid = F.filter(findings, lambda each: each["pseudonym"].isNotNull())
        rewritten = when(
            size(valid) > 0, replace_matches(text, pattern, shown)
        ).otherwise(text)
        replaced = transform(valid, lambda each: each.dropFields("value"))
        return struct(rewritten.alias("text"), replaced.alias("replaced"))

    values = when(
        text.rlike(_PREFILTER_PATTERN), regexp_extract_all(text, lit(pattern), 0)
    )
    findings = transform(
        coalesce(values, array()),
        lambda value: _classify_and_pseudonymise(value, chosen, key, inverse),
    )
    # A generator keeps Catalyst from copying the expression into each column that is taken from it.
    done = docs.withColumn("replaced", explode(array(let(findings, outcome))))
    return done.withColumns(
        {
            "text": col("replaced.text"),
            "n_replaced": size("replaced.replaced").cast("bigint"),
            "replaced": col("replaced.replaced"),
        }
    )


def _classify_and_pseudonymise(
    value: Column, kinds: Sequence[PiiType], key: str, inverse: bool
) -> Column:
    def unless_it_is(otherwise: Column, kind: PiiType) -> Column:
        pseudonym = kind.pseudonym(value, Cipher(key, kind.name, inverse)).alias(
            "pseudonym"
        )
        fields = (value.alias("value"), lit(kind.name).alias("kind"), pseudonym)
        return when(value.rlike(f"^(?:{kind.pattern})$"), struct(*fields)).otherwise(
            otherwise
        )

    return reduce(unless_it_is, reversed(kinds), lit(None))
