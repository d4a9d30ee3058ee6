"""Specification of a table's schema, key and file layout."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Layout:
    """The name, schema and key of a table.

    ``bookkeeping`` defines metadata columns used by jobs and hidden from readers. ``generated``
    maps columns to SQL expressions evaluated on every write. Rows with the same value in the
    ``cluster`` column are written to the same file, and files are sorted by ``order``. The defaults
    for both are optimized for key lookups.
    """

    name: str
    schema: StructType
    key: Sequence[str] = ()
    bookkeeping: StructType = field(default_factory=StructType)
    order: Sequence[str] = ()
    cluster: str | None = None
    generated: Mapping[str, str] = field(default_factory=dict)

    @property
    def clustered_by(self) -> str | None:
        return self.cluster or next(
            (name for name in ("run_id", "auction_id") if name in self.key), None
        )

    @property
    def sorted_by(self) -> Sequence[str]:
        return self.order or list(
            dict.fromkeys(filter(None, [self.clustered_by, *self.key]))
        )
