"""Versioned result storage with atomic commits.

Spark's overwrite mode deletes the old data before the new data is complete, so a job that fails
midway leaves nothing to read. Here each write goes to a new directory under the target and is then
committed by a small version file that lists the current directories::

    <target>/data/<random name>/...
    <target>/versions/0000000007.json

No version references the output of a failed run, so readers never see it. Nothing is deleted
automatically; ``unused_folders`` lists what is safe to remove. A target supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from aidlens.sources.files import SharedPath

KEY_BUCKETS = 16

_PARTITION_COLUMN = "slice"

# Compaction threshold: this many parts in the same partition and tier are merged into one part in the
# next tier. This keeps the part count and write amplification logarithmic in the number of appends.
_PARTS_PER_TIER = 8


class _Part(NamedTuple):
    folder: str
    slice: int | None = None
    tier: int = 0


@dataclass(frozen=True)
class _Version:
    number: int = 0
    parts: Sequence[_Part] = ()
    schema: dict | None = None
    sliced_by: str | None = None
    batch_id: int | None = None
    appended: Sequence[str] = ()

    def reflects(self, batch_id: int | None) -> bool:
        return None not in (batch_id, self.batch_id) and batch_id <= self.batch_id


class StoredFolder:
    """An atomically replaced directory of files in any format, such as a model or a CSV export."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def version(self) -> int:
        """Return the number of committed writes. Versions are consecutive, so no directory listing is needed."""
        upper = 1
        while self._version_file(upper).exists():
            upper *= 2
        return (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda n: not self._version_file(n).exists(),
            )
            - 1
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._version_file(1).exists()

    def location(self) -> str:
        """Return the data directory of the latest committed version."""
        return f"{self.path}/{self._required().parts[0].folder}"

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a new directory path to write to, and commit it if the block exits without error."""
        previous = self.version()
        folder = _new_data_path()
        yield f"{self.path}/{folder}"
        self._publish(_Version(previous + 1, [_Part(folder)]))

    def unused_folders(self, keep: int = 1) -> list[str]:
        """List data directories unused by the last ``keep`` versions. Delete them only while no job is writing here."""
        versions = range(self.version(), 0, -1)[: max(keep, 1)]
        referenced = {
            part.folder.split("/")[1]
            for number in versions
            for part in self._read_version(number).parts
        }
        data_dir = f"{self.path}/data"
        return [
            f"{data_dir}/{name}"
            for name in SharedPath(self.spark, data_dir).names()
            if name not in referenced
        ]

    def _version_file(self, number: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/versions/{number:010d}.json")

    def _read_version(self, number: int) -> _Version:
        version = (
            _Version(**json.loads(self._version_file(number).read_text()))
            if number
            else _Version()
        )
        return replace(version, parts=[_Part(*part) for part in version.parts])

    def _latest(self) -> _Version:
        return self._read_version(self.version())

    def _required(self) -> _Version:
        version = self._latest()
        if version.number == 0:
            raise FileNotFoundError(f"Nothing complete is stored at {self.path}")
        return version

    def _publish(self, version: _Version) -> None:
        self._version_file(version.number).create_text(
            json.dumps(asdict(version)), f"{uuid4().hex}.draft"
        )


class StoredTable(StoredFolder):
    """A versioned Parquet table that supports overwrite, append and partition overwrite.

    ``sliced_by`` is a low-cardinality SQL expression for a row's partition (slice) number, such as a
    calendar period or a hash bucket. It is only needed for writes and partition-level access. A write
    with a streaming ``batch_id`` is skipped if that batch is already committed, so replays are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, sliced_by: str | None = None):
        super().__init__(spark, path)
        self.sliced_by = sliced_by

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the latest version, scanning only the given ``partitions`` if specified."""
        version = (
            self._required()
            if partitions is None
            else self._require_own_slicing(self._required())
        )
        return self._rows(
            version,
            (
                part
                for part in version.parts
                if partitions is None or part.slice in partitions
            ),
        )

    def read_like(
        self, df: DataFrame, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame with the schema of ``df`` if the table does not exist."""
        return self.read(partitions) if self.exists() else df.limit(0)

    def slices_of(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct partition numbers of the rows in ``df``."""
        return sorted(
            partition
            for (partition,) in df.selectExpr(self.sliced_by).distinct().collect()
        )

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table's current contents."""
        previous = self._latest()
        if not previous.reflects(batch_id):
            self._publish_parts(
                replace(previous, appended=()), df, self._write(df), batch_id
            )

    def adopt(self) -> None:
        """Rewrite the table if its stored partitioning differs, e.g. when a stream takes over from a batch job."""
        if self.exists() and self._latest().sliced_by != self.sliced_by:
            self.replace(self.read())

    def append(
        self, df: DataFrame, name: str | None = None, batch_id: int | None = None
    ) -> None:
        """Append ``df``, unless a write with the same ``name`` or ``batch_id`` is already committed."""
        previous = self._require_own_slicing(self._latest())
        if name in previous.appended or previous.reflects(batch_id):
            return
        appended_names = [*previous.appended, name] if name else previous.appended
        version = replace(
            previous, appended=appended_names, schema=df.schema.jsonValue()
        )
        parts, tier = [*previous.parts, *self._write(df, tier=1)], 1
        while to_merge := _find_parts_to_compact(parts, tier):
            tier += 1
            parts = [part for part in parts if part not in to_merge] + self._write(
                self._rows(version, to_merge), tier
            )
        self._publish_parts(version, df, parts, batch_id)

    def replace_slices(
        self,
        df: DataFrame,
        partitions: Collection[int],
        batch_id: int | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite only the given ``partitions`` with ``df``. Every row must belong to one of them.

        With ``rebalance=False`` there is no shuffle, and each task writes a file per table partition it holds.
        """
        previous = self._require_own_slicing(self._latest())
        if not previous.reflects(batch_id):
            unchanged_parts = [
                part for part in previous.parts if part.slice not in partitions
            ]
            self._publish_parts(
                previous,
                df,
                unchanged_parts + self._write(df, rebalance=rebalance),
                batch_id,
            )

    def _require_own_slicing(self, version: _Version) -> _Version:
        if version.number and version.sliced_by != self.sliced_by:
            raise ValueError(
                f"{self.path} is sliced by {version.sliced_by}, not by {self.sliced_by}"
            )
        return version

    def _rows(self, version: _Version, parts: Iterable[_Part]) -> DataFrame:
        paths = [f"{self.path}/{part.folder}" for part in parts]
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *paths
        )

    def _write(
        self, df: DataFrame, tier: int = 0, rebalance: bool = True
    ) -> list[_Part]:
        folder = _new_data_path()
        if self.sliced_by is None:
            (df.hint("rebalance") if tier > 1 else df).write.parquet(
                f"{self.path}/{folder}"
            )
            return [_Part(folder, None, tier)]
        # Rebalancing reduces the file count per partition and splits partitions that are too large for one task.
        output_df = df.withColumn(_PARTITION_COLUMN, expr(self.sliced_by))
        output_df = (
            output_df.hint("rebalance", _PARTITION_COLUMN) if rebalance else output_df
        )
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(f"{self.path}/{folder}")
        names = [
            name
            for name in SharedPath(self.spark, f"{self.path}/{folder}").names()
            if name.startswith(_PARTITION_COLUMN)
        ]
        return [
            _Part(
                f"{folder}/{name}",
                int(name.removeprefix(f"{_PARTITION_COLUMN}=")),
                tier,
            )
            for name in names
        ]

    def _publish_parts(
        self,
        previous: _Version,
        df: DataFrame,
        parts: list[_Part],
        batch_id: int | None,
    ) -> None:
        last_batch_id = previous.batch_id if batch_id is None else batch_id
        schema = df.schema.jsonValue()
        self._publish(
            _Version(
                previous.number + 1,
                parts,
                schema,
                self.sliced_by,
                last_batch_id,
                previous.appended,
            )
        )


def hash_bucket(column: str, num_buckets: int) -> str:
    """Return a SQL expression that hash-partitions rows by ``column``."""
    return f"pmod(xxhash64({column}), {num_buckets})"


def _find_parts_to_compact(parts: Sequence[_Part], tier: int) -> set[_Part]:
    counts = Counter(part.slice for part in parts if part.tier == tier)
    return {
        part
        for part in parts
        if part.tier == tier and counts[part.slice] >= _PARTS_PER_TIER
    }


def _new_data_path() -> str:
    return f"data/{uuid4().hex}"
