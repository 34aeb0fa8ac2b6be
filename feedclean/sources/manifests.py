"""Manifests that track a folder table's active Parquet directories and committed loads.

Each commit writes the next numbered file, ``_manifests/<edition>.json``, which lists all active
directories. Readers open only the latest manifest, and locate it without a directory listing.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace

from feedclean.sources.files import Folder, load_label

_MANIFEST_PATH = "_manifests/{}.json"
_COMMIT_MARKER_PATH = "_landed/{}"


@dataclass(frozen=True)
class Manifest:
    """A table snapshot.

    ``parts`` maps each directory, such as ``load_no=7/day=1``, to whether it holds upserted rows.
    """

    edition: int = 0
    label: str = ""
    schema: Mapping | None = None
    partition_by: Sequence[str] = ()
    parts: Mapping[str, bool] = field(default_factory=dict)
    keys: Sequence[str] = ()
    version: Sequence[str] = ()
    days: Sequence[str] | None = None

    def but(self, **changes) -> "Manifest":
        """Return a copy with the given fields replaced."""
        return replace(self, **changes)

    def without(self, should_drop: Callable[[str], bool]) -> "Manifest":
        """Return a copy without the parts matching ``should_drop``."""
        return self.but(
            parts={
                part: is_upsert
                for part, is_upsert in self.parts.items()
                if not should_drop(part)
            }
        )


def load_no_of(part: str) -> int:
    """Parse the load number from a part's path."""
    return int(part.partition("/")[0].removeprefix("load_no="))


def partition_of(part: str) -> str:
    """Return a part's partition path, such as ``day=1``, or an empty string if unpartitioned."""
    return part.partition("/")[2]


class ManifestStore:
    """Reads and commits the manifests of the table at ``root``."""

    def __init__(self, root: Folder):
        self._root = root
        self._known = Manifest()

    def newest(self) -> Manifest:
        """Return the latest manifest. Its ``edition`` is 0 if the table does not exist yet."""
        edition = self._root.last_number(_MANIFEST_PATH, self._known.edition)
        if edition != self._known.edition:
            self._known = Manifest(
                **json.loads(self._root.read_text(_MANIFEST_PATH.format(edition)))
            )
        return self._known

    def has_load(self, load_id: str) -> bool:
        label = load_label(load_id)
        return self.newest().label == label or self._root.exists(
            _COMMIT_MARKER_PATH.format(label)
        )

    def commit(
        self, update_fn: Callable[[Manifest], Manifest], load_id: str | None = None
    ) -> None:
        """Commit the next manifest. On a write conflict, reapply ``update_fn`` to the latest one."""
        while True:
            latest = self.newest()
            if latest.label:
                self._root.make(_COMMIT_MARKER_PATH.format(latest.label))
            edition = latest.edition + 1
            label = load_label(load_id) if load_id else ""
            manifest_json = json.dumps(
                asdict(update_fn(latest).but(edition=edition, label=label))
            )
            with suppress(FileExistsError):
                return self._root.write_text(
                    _MANIFEST_PATH.format(edition), manifest_json
                )
