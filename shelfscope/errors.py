"""Exception types that callers may want to handle separately."""


class DumpReadError(Exception):
    """The dump is missing, unreadable or not UTF-8. Nothing has been written."""


class DumpWriteError(Exception):
    """Dump files could not be written. Any files already in the output are complete."""


class MissingTableError(Exception):
    """A table required by the job does not exist in the folder."""


class PurgeIncompleteError(Exception):
    """Purged rows may remain in `paths`. The tables were updated, but no receipt was written."""

    def __init__(self, reason: str, paths: list[str]):
        super().__init__(f"{len(paths)} path(s), such as {paths[0]}: {reason}")
        self.paths = paths


class WarehouseWriteError(Exception):
    """A change could not be written or published. Readers still see the previous state."""
