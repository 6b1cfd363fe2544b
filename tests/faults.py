"""Fault injection helpers that simulate crashes around table writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from dropmart.sources.tables import Table


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def crash_before_write(table_name: str) -> Iterator[None]:
    with _patch_write_to_crash(table_name, write_first=False):
        yield


@contextmanager
def crash_after_write(table_name: str) -> Iterator[None]:
    with _patch_write_to_crash(table_name, write_first=True):
        yield


def _patch_write_to_crash(table_name: str, write_first: bool):
    original_write = Table._write

    def failing_write(table: Table, *args):
        if not table.path.endswith(f"/{table_name}"):
            return original_write(table, *args)
        if write_first:
            original_write(table, *args)
        raise SimulatedCrash(table_name)

    return mock.patch.object(Table, "_write", failing_write)
