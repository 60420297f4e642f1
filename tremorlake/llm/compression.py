"""Texts in compressed form, for steps that move whole texts between machines."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: Bytes in front of the compressed ones that say how long the text is.
_LENGTH = 8


@F.pandas_udf(BinaryType())
def compressed(texts: pd.Series) -> pd.Series:
    """Each text in a form that :func:`restored` reads; null stays null."""
    return texts.map(_compress, na_action="ignore")


def _compress(text: str) -> bytes:
    written = text.encode()
    return len(written).to_bytes(_LENGTH, "little") + pa.compress(written, codec="zstd", asbytes=True)


def restored(packed: bytes | None) -> str | None:
    """The text that :func:`compressed` wrote."""
    if packed is None:
        return None
    length = int.from_bytes(packed[:_LENGTH], "little")
    return pa.decompress(packed[_LENGTH:], length, codec="zstd", asbytes=True).decode()
