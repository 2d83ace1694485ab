"""Discovery of the library's queries and table definitions by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from sirenlake.cities import CITIES
from sirenlake.plans.ledger import ledger_of
from sirenlake.schemas import (
    Table,
    failed_pages_table,
    rejects_table,
    unreadable_files_table,
)

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("sources", "plans", "streaming", "quality", "analytics", "models")


def discover_queries() -> dict[str, Query]:
    """Return the public functions that map ``(spark, data_dir)`` to a DataFrame, excluding ``read_*`` helpers."""
    return {
        member.__name__: member
        for member in _iter_module_members()
        if inspect.isfunction(member) and _is_query(member)
    }


def tables() -> dict[str, Table]:
    """Return every table that a job reads or writes, keyed by name."""
    quarantine_tables = (
        factory(city)
        for city in CITIES
        for factory in (failed_pages_table, unreadable_files_table, rejects_table)
    )
    declared_tables = [
        member
        for member in (*_iter_module_members(), *quarantine_tables)
        if isinstance(member, Table)
    ]
    return {
        table.name: table
        for table in (*declared_tables, *map(ledger_of, declared_tables))
    }


def get_query_summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def _iter_module_members() -> Iterator[object]:
    for package in (import_module(f"sirenlake.{name}") for name in _PACKAGES):
        for module in pkgutil.iter_modules(
            package.__path__, prefix=f"{package.__name__}."
        ):
            yield from (
                value
                for name, value in vars(import_module(module.name)).items()
                if not name.startswith("_")
            )


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    is_reader = function.__name__.startswith("read_")
    return (
        not is_reader
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
