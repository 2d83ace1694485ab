"""Options for loading LA data from an archive."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LoadOptions:
    """Options that control which LA archive files are loaded and how.

    Attributes:
        wrap_midnight: Store a response from 23:58 to 00:03 as 5 minutes rather than -1435.
        only_new_files: Append only the files that have not been loaded by an earlier run.
    """

    wrap_midnight: bool = False
    only_new_files: bool = False


DEFAULT_LOAD_OPTIONS = LoadOptions()
