"""Fault injection helpers that simulate an application crash at critical points in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillage.sources.files import SharedPath
from tillage.sources.revisions import RevisionedTable
from tillage.sources.tables import StoredTable


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_while_overwriting(table_name: str) -> Iterator[None]:
    """Simulate a crash while writing to an existing table, losing the overwritten data and most new rows."""
    original_save = StoredTable._save

    def partial_save(table, df, folder, **options):
        if (
            table.spec.name != table_name
            or not table.exists()
            or "/staged/" in str(folder)
        ):
            return original_save(table, df, folder, **options)
        original_save(table, df.limit(1), folder, **options)
        raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(StoredTable, "_save", partial_save)
        yield


@contextmanager
def stop_while_appending(table_name: str) -> Iterator[None]:
    """Simulate a crash after only the first staged file has been moved into the table."""
    original_move = SharedPath.move_into

    def move_then_crash(path, target):
        original_move(path, target)
        if f"/{table_name}/" in str(target):
            raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(SharedPath, "move_into", move_then_crash)
        yield


@contextmanager
def stop_after_writing(table_name: str) -> Iterator[None]:
    """Simulate a crash right after a table write, before the job can record its progress."""

    def inject_crash(write_method):
        def write_then_crash(table, *args, **kwargs):
            result = write_method(table, *args, **kwargs)
            if table.spec.name == table_name:
                raise SimulatedCrash("stopped on purpose")
            return result

        return write_then_crash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        for method in ("replace", "append", "rewrite"):
            patch.setattr(
                StoredTable, method, inject_crash(getattr(StoredTable, method))
            )
        patch.setattr(RevisionedTable, "revise", inject_crash(RevisionedTable.revise))
        yield
