"""Fault injection for interrupting a job at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from sheetpanel.sources.folder import Folder


@contextmanager
def stopped_before_commit(table: str) -> Iterator[None]:
    """Inject a failure between writing and committing the files of `table`, and assert that the job raises it."""
    original_create_text = Folder.create_text

    def fail_on_commit(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}/editions"):
            raise RuntimeError("stopped on purpose")
        original_create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Folder, "create_text", fail_on_commit)
        yield
