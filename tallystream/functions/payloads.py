"""Base64 message bodies to text and back."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _binary(data: Column) -> Column:
    # Both alphabets: the URL-safe one maps '-' and '_' onto '+' and '/'. Padding is optional.
    return F.try_to_binary(F.translate(data, "-_", "+/"), F.lit("base64"))


def is_base64(data: Column) -> Column:
    """True when ``data`` is base64 in the standard or URL-safe alphabet, padding optional.

    Null for null data. White space is not part of either alphabet and makes it false.
    """
    return _binary(data).isNotNull() & ~data.rlike(r"\s")


def decode_payload(data: Column) -> Column:
    """The UTF-8 text of a base64 body; malformed byte sequences become U+FFFD.

    Null when ``data`` is null or not base64. The empty string decodes to the empty string.
    """
    return F.when(is_base64(data), F.make_valid_utf8(_binary(data).cast("string")))


def encode_payload(text: Column) -> Column:
    """Standard base64 of the UTF-8 bytes of ``text``, padded and on one line."""
    return F.translate(F.base64(F.encode(text, "UTF-8")), "\r\n", "")
