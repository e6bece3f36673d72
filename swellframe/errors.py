"""Exception and warning classes."""


class SwellframeError(Exception):
    """Base class for all swellframe errors."""


class QueryError(SwellframeError, ValueError):
    """A query is malformed or incompatible with its datasource."""


class GeometryError(SwellframeError, ValueError):
    """A geometry is not a well-formed Point, MultiPoint or Polygon."""


class CrsError(SwellframeError, ValueError):
    """A coordinate reference system is unknown or not supported."""


class DatasourceError(SwellframeError, ValueError):
    """A datasource's properties failed validation against the datasource model."""


class FormatError(SwellframeError, ValueError):
    """A file is corrupt or uses an unsupported feature of its format."""


class UnknownDatasourceError(SwellframeError, KeyError, IndexError):
    """No datasource exists with the requested id."""

    def __str__(self) -> str:
        return f"Datasource {self.args[0]!r} not found"


class WriteError(SwellframeError):
    """A write was rejected. Existing data is unchanged."""


class AppendRefusedError(WriteError):
    """Appended coordinate values are incompatible with the stored ones. ``verdict`` names the violated rule."""

    def __init__(self, verdict: str, reason: str):
        super().__init__(f"Append refused ({verdict}): {reason}")
        self.verdict = verdict


class LeftoverFilesWarning(UserWarning):
    """Deleted rows still occupy storage in ``folders``, because only files written by the current run are removed."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"{len(folders)} unused folders of other runs remain to be deleted, such as {folders[0]}"
        )
        self.folders = folders
