"""Encode documents to BPE token IDs and decode them, without a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, size

from cabclock.llm.corpus import text_or_empty
from cabclock.llm.tasks import chunked_udf
from cabclock.llm.tokenizer import Tokenizer


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Tokenize ``text`` and add the ``token_ids`` and ``n_tokens`` columns.

    With ``round_trip``, a ``decoded`` column is added in the same pass. Existing columns with these
    names are overwritten and all others pass through. Each row is encoded independently and without
    truncation, regardless of its ID or length. Null text produces no tokens, invalid UTF-8 is
    replaced with U+FFFD, and empty input returns an empty DataFrame.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["ids", "decoded"]
        )

    text = make_valid_utf8(text_or_empty())
    if round_trip:
        round_trip_udf = chunked_udf(
            encode_and_decode, "struct<ids: array<int>, decoded: string>"
        )
        encoded_df = docs.withColumn("token_ids", round_trip_udf(text)).withColumns(
            {"token_ids": col("token_ids.ids"), "decoded": col("token_ids.decoded")}
        )
    else:
        encoded_df = docs.withColumn(
            "token_ids", chunked_udf(tokenizer.encode, "array<int>")(text)
        )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into the ``decoded`` column, overwriting it if present.

    A null array decodes to an empty string. Null and unknown token IDs are skipped.
    """
    return encoded_df.withColumn(
        "decoded", chunked_udf(tokenizer.decode, "string")("token_ids")
    )
