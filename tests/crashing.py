"""Fault injection for simulating a job crash between table writes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from feedgauge.sinks.store import TableStore


@contextmanager
def crash_after_writes(writes: int = 1) -> Iterator[None]:
    """Inject a failure after `writes` table writes and assert that the block raises it."""
    original_write = TableStore.write
    completed_writes = []

    def write_then_crash(*args):
        original_write(*args)
        completed_writes.append(args)
        if len(completed_writes) == writes:
            raise InterruptedError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(TableStore, "write", write_then_crash)
        yield
