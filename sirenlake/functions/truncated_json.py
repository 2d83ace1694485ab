"""Recover complete records from truncated JSON files, which Spark's parser rejects."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Suffixes that complete any truncated token: a string, an escape sequence, a number or a literal.
_TOKEN_COMPLETIONS = (
    "",
    '"',
    'n"',
    '0000"',
    "0",
    "e",
    "ue",
    "rue",
    "se",
    "lse",
    "alse",
    "l",
    "ll",
    "ull",
)
_SEPARATORS = re.compile(r"[ \t\r\n,]*")


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _is_truncated(decoder: json.JSONDecoder, text: str) -> bool:
    """Check whether the only error in ``text`` is an unexpected end of input."""
    for suffix in _TOKEN_COMPLETIONS:
        try:
            decoder.decode(text + suffix)
        except json.JSONDecodeError as error:
            if error.pos == len(text) + len(suffix):
                return True
        except (ValueError, RecursionError):
            return False
    return False


def extract_complete_records(text: str, depth: int) -> list[str]:
    """Return the raw text of each complete object nested ``depth`` arrays deep in truncated JSON.

    Any other input yields an empty list.
    """
    decoder = json.JSONDecoder(parse_constant=_reject_constant, parse_int=str)
    if not _is_truncated(decoder, text):
        return []
    records, current_depth, pos = [], 0, 0
    while (pos := _SEPARATORS.match(text, pos).end()) < len(text):
        if text[pos] == "[" and current_depth < depth:
            current_depth, pos = current_depth + 1, pos + 1
        elif text[pos] == "]":
            current_depth, pos = current_depth - 1, pos + 1
        elif text[pos] == "{" and current_depth == depth:
            try:
                start, (_, pos) = pos, decoder.raw_decode(text, pos)
            except json.JSONDecodeError:
                break
            records.append(text[start:pos])
        else:
            return []
    return records


def recover_records(body: Column, nested: bool) -> Column:
    """Apply :func:`extract_complete_records` to a non-null archive body, returning an array of JSON strings."""

    @pandas_udf("array<string>")
    def recover(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: extract_complete_records(text, depth=2 if nested else 1)
        )

    return recover(body)
