"""Directory layout for the commits of a versioned table.

The first 256 commits are stored in the table root, and each subsequent 256 in a volume `volumes/<a>/<b>`.
Volumes are listed lazily, so the time to open a table does not grow with its commit history.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from topuplens import filesystem

VOLUME_SIZE = 256
SUCCESS_MARKER = "_SUCCESS"
FOLDER_PATTERN = re.compile(r"commit=(\d+)-(\d+)-([\w.-]*)-[0-9a-f]{8}", re.ASCII)


@dataclass(frozen=True)
class CommitSegment:
    """A directory covering commits `first` to `last`. Only compacted segments have no label."""

    last: int
    first: int
    label: str
    volume: str
    name: str

    @property
    def path(self) -> str:
        return f"{self.volume}/{self.name}"


class CommitFolders:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._listed: dict[int, list[CommitSegment]] = {}
        latest_volume = self._newest_volume()
        # The latest volume may contain only an incomplete write.
        segments = self._parts_in(latest_volume) or self._parts_in(
            max(latest_volume - 1, 0)
        )
        self.version = max((segment.last for segment in segments), default=0)

    def live(self, version: int) -> Iterator[CommitSegment]:
        """Yield the minimal set of segments covering commits 1 to `version`, newest first."""
        while version:
            if not (candidates := self._ending_at(version)):
                raise FileNotFoundError(f"commit {version} of {self._path} is missing")
            widest_segment = min(candidates, key=lambda segment: segment.first)
            yield widest_segment
            version = widest_segment.first - 1

    def all(self) -> Iterator[CommitSegment]:
        for volume in range(_get_volume_index(self.version) + 1):
            yield from self._list(volume)

    def last_label(self) -> str:
        return max(
            (segment.label for segment in self._ending_at(self.version)), default=""
        )

    def labelled(self, label: str, ever: bool) -> CommitSegment | None:
        """Find a segment by label in the latest two volumes, or in all volumes if `ever` is true."""
        volumes = range(_get_volume_index(self.version), -1, -1)[: None if ever else 2]
        segments = (segment for volume in volumes for segment in self._parts_in(volume))
        return next(
            (segment for segment in segments if label and segment.label == label), None
        )

    def new_part(
        self, first_version: int, last_version: int, label: str
    ) -> CommitSegment:
        name = f"commit={last_version:012d}-{first_version:012d}-{label}-{uuid.uuid4().hex[:8]}"
        if not FOLDER_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label may hold letters, digits, '_', '.' and '-', not {label!r}"
            )
        return CommitSegment(
            last_version,
            first_version,
            label,
            self._volume_path(_get_volume_index(last_version)),
            name,
        )

    def add(self, segment: CommitSegment) -> None:
        """Register a newly written segment and update the current version."""
        segments = self._parts_in(_get_volume_index(segment.last))
        if segment not in segments:
            segments.append(segment)
        self.version = segment.last

    def look_again(self) -> None:
        """Invalidate the cached listings to pick up compactions by other processes."""
        self._listed = {}

    def _newest_volume(self) -> int:
        volumes_root = f"{self._path}/volumes"
        if (
            group := filesystem.get_max_numeric_name(self._spark, volumes_root)
        ) is None:
            return 0
        return group * VOLUME_SIZE + (
            filesystem.get_max_numeric_name(self._spark, f"{volumes_root}/{group}") or 0
        )

    def _ending_at(self, version: int) -> list[CommitSegment]:
        return [
            segment
            for segment in self._parts_in(_get_volume_index(version))
            if segment.last == version
        ]

    def _parts_in(self, volume: int) -> list[CommitSegment]:
        if volume not in self._listed:
            self._listed[volume] = self._list(volume)
        return self._listed[volume]

    def _list(self, volume: int) -> list[CommitSegment]:
        folder = self._volume_path(volume)
        matches = map(
            FOLDER_PATTERN.fullmatch,
            sorted(filesystem.folders_holding(self._spark, folder, SUCCESS_MARKER)),
        )
        segments = [
            CommitSegment(int(m[1]), int(m[2]), m[3], folder, m[0])
            for m in matches
            if m
        ]
        commits: dict[int, CommitSegment] = {}
        for segment in segments:
            if (
                segment.label
                and (existing := commits.setdefault(segment.last, segment)).label
                != segment.label
            ):
                raise RuntimeError(
                    f"{self._path} had two writers at once: {existing.name} and {segment.name}"
                )
        return segments

    def _volume_path(self, volume: int) -> str:
        return (
            f"{self._path}/volumes/{volume // VOLUME_SIZE}/{volume % VOLUME_SIZE}"
            if volume
            else self._path
        )


def _get_volume_index(version: int) -> int:
    return max(version - 1, 0) // VOLUME_SIZE
