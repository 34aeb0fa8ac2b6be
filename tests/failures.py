"""Test helpers for fault injection and restart recovery."""

import pytest
from pyspark.errors import StreamingQueryException


class FlakySink:
    """Table or topic wrapper that can raise after a write to simulate a lost acknowledgement."""

    def __init__(self, store):
        self._store = store
        self.fails_next = False

    def __getattr__(self, name):
        def wrapper(*args, **kwargs):
            result = getattr(self._store, name)(*args, **kwargs)
            if self.fails_next and name in ("append", "upsert", "replace", "publish"):
                self.fails_next = False
                raise ConnectionError("acknowledgement lost")
            return result

        return wrapper


class WriteOnlyTable:
    """Table wrapper that fails the test on any read."""

    def __init__(self, table):
        self._table = table

    def __getattr__(self, name):
        assert not name.startswith("read"), "the job has read its own output"
        return getattr(self._table, name)


def run_with_restarts(batches, publish_batch, run_stream, flaky_sink):
    for batch_index, batch in enumerate(batches):
        publish_batch(batch)
        if batch_index == 1:
            flaky_sink.fails_next = True
            with pytest.raises(StreamingQueryException, match="acknowledgement lost"):
                run_stream()
        run_stream()
