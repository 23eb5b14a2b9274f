"""Sidecar status files that track the progress of each table's latest write."""

import dataclasses
import json
from enum import StrEnum

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from pitchflow.sources.locations import Location

_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException")


class WriteState(StrEnum):
    """Lifecycle state of a table write."""

    WRITING = "writing"
    PATCHING = "patching"
    STAGED = "staged"
    READY = "ready"


@dataclasses.dataclass(frozen=True)
class TableStatus:
    """A table's metadata and write state.

    Attributes:
        state: State of the latest write.
        schema: Table schema in Spark's JSON format, used to register the table in a new catalog.
        partition_by: Partition columns.
        token: Caller-supplied identifier of the latest write.
        staging: Staging directory of the pending change, relative to the warehouse root.
        replaces_all: Whether the staged change overwrites the whole table rather than individual partitions.
        version: Version number of this status record.
    """

    state: str
    schema: dict
    partition_by: list[str]
    token: str | None = None
    staging: str | None = None
    replaces_all: bool = False
    version: int = 0


class StatusJournal:
    """Persists a table's status by alternating writes between two files.

    A crash during an update corrupts only the file being written, while the other still holds the
    previous status. This avoids atomic renames, which object stores do not support.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._slots = [Location(spark, f"{path}.{slot}.json") for slot in (0, 1)]

    def read(self) -> TableStatus | None:
        """Return the latest fully written status, or None if there is none."""
        valid_statuses = filter(None, map(_read_slot, self._slots))
        return max(valid_statuses, key=lambda status: status.version, default=None)

    def write(self, status: TableStatus, **changes: object) -> TableStatus:
        """Persist `status` with `changes` applied, and return it with its new version."""
        previous = self.read()
        status = dataclasses.replace(
            status, **changes, version=previous.version + 1 if previous else 0
        )
        self._slots[status.version % 2].write_bytes(
            json.dumps(dataclasses.asdict(status)).encode()
        )
        return status


def _parse_status(payload: bytes) -> TableStatus:
    """Deserialize a status, ignoring unknown fields written by other library versions."""
    known_fields = {field.name for field in dataclasses.fields(TableStatus)}
    return TableStatus(
        **{
            name: value
            for name, value in json.loads(payload).items()
            if name in known_fields
        }
    )


def _read_slot(slot: Location) -> TableStatus | None:
    try:
        return _parse_status(slot.read_bytes()) if slot.exists() else None
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in _PARTIAL_WRITE_ERRORS:
            return None
        raise
