"""Locate JSON array element boundaries without parsing, so that elements can be copied verbatim."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_ESCAPE = re.compile(rb"\\.", re.DOTALL)


class StructuralIndex:
    """Index of the quotes, brackets, braces and commas in a JSON chunk, which must not start mid-escape."""

    def __init__(self, text: bytes) -> None:
        data = np.frombuffer(_ESCAPE.sub(b"__", text), np.uint8)
        self._places = np.flatnonzero(np.isin(data, list(b'"[]{},')))
        self._marks = data[self._places]
        is_quote = self._marks == ord('"')
        self._after_odd_quotes = np.logical_xor.accumulate(is_quote)
        self._steps = np.isin(self._marks, list(b"[{")).astype(np.int64) - np.isin(
            self._marks, list(b"]}")
        )
        self.n_quotes = int(is_quote.sum())

    def depth_change(self, starts_in_string: bool) -> int:
        """Return the net change in nesting depth across the chunk."""
        return int(self._steps[self._after_odd_quotes == starts_in_string].sum())

    def least_comma_depth(self, starts_in_string: bool) -> int | None:
        """Return the minimum comma depth relative to the chunk's start, or ``None`` if it has no structural comma."""
        outside_string = self._after_odd_quotes == starts_in_string
        depths = np.cumsum(self._steps * outside_string)[
            outside_string & (self._marks == ord(","))
        ]
        return int(depths.min()) if depths.size else None

    def top_level_commas(
        self, starts_in_string: bool = False, start_depth: int = 0
    ) -> list[int]:
        """Return the byte offsets of the outermost array's commas, given that the chunk begins at ``start_depth``."""
        outside_string = self._after_odd_quotes == starts_in_string
        is_top_level = start_depth + np.cumsum(self._steps * outside_string) == 1
        return self._places[
            outside_string & is_top_level & (self._marks == ord(","))
        ].tolist()


def split_json_array(text: Column) -> Column:
    """Split a valid, non-null JSON array into the raw text of its elements."""

    def extract_items(body: bytes) -> list[bytes]:
        boundaries = [
            body.index(b"["),
            *StructuralIndex(body).top_level_commas(),
            body.rindex(b"]"),
        ]
        return [
            item
            for start, end in pairwise(boundaries)
            if (item := body[start + 1 : end].strip())
        ]

    def split(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [extract_items(body.as_py()) for body in bodies], pa.list_(pa.string())
        )

    return arrow_udf(split, "array<string>")(text.cast("binary"))
