"""Skipping a build whose tables are still as its last run left them.

Spark gives every data file a new name, so the names of a table's files tell whether it has been written since.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from tillage.settings import Settings
from tillage.sources.files import SharedPath
from tillage.sources.lake import Lake
from tillage.sources.tables import TableSpec

log = logging.getLogger(__name__)


def build_if_stale(
    lake: Lake,
    build: Callable[[Lake], object],
    reads: Sequence[TableSpec],
    writes: Sequence[TableSpec] = (),
    publishes: Sequence[str] = (),
) -> None:
    """Run ``build``, unless its tables and the settings are unchanged since it last finished here.

    A finished build leaves an empty file that is named after that state. One that stopped leaves none.
    """
    inputs = (Settings.of(lake.spark), _list_input_files(map(lake.read, reads)))

    def stamp() -> SharedPath:
        stored = [lake.read(spec) for spec in writes if lake.table(spec).exists()]
        published = [
            lake.published(name) for name in publishes if lake.is_published(name)
        ]
        state = hashlib.sha256(
            repr(
                (inputs, _list_input_files(stored), _list_input_files(published))
            ).encode()
        )
        return (
            SharedPath(lake.spark, lake.path("stamps", build.__name__))
            / state.hexdigest()
        )

    if stamp().exists():
        log.info("%s: up to date", build.__name__)
    else:
        build(lake)
        stamp().touch()


def _list_input_files(tables: Iterable[DataFrame]) -> list[list[str]]:
    return [sorted(rows.inputFiles()) for rows in tables]
