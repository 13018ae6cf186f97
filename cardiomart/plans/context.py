"""Run context: the run's clock, audit user, and where its tables live.

A run has exactly one timestamp. Load dates and audit times derive from it, so
every table of a run agrees and a rerun with the same timestamp reproduces
its partitions exactly.

Storage comes from the session: the shared folder named by
``spark.checkpoint.dir`` (falling back to ``spark.sql.warehouse.dir``) holds
the warehouse layers, the serving database, saved models and stream
checkpoints. Nothing is written to machine-local temporary folders.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from cardiomart.sources.store import CatalogStore, JdbcStore, TableStore, ensure_checkpoint_dir, shared_root

DEFAULT_RUN_TS = "2024-03-01 08:30:00"
DEFAULT_USER = "default_user"

# Load-date formats: the wide landing job uses 'yyyy_MMdd', the narrow ones 'yyyyMMdd'.
WIDE_DATE_PATTERN = "yyyy_MMdd"
NARROW_DATE_PATTERN = "yyyyMMdd"


def _strftime(pattern: str) -> str:
    return pattern.replace("yyyy", "%Y").replace("MM", "%m").replace("dd", "%d")


def load_date(run_ts: str = DEFAULT_RUN_TS, pattern: str = WIDE_DATE_PATTERN) -> str:
    """The calendar day before a 'yyyy-MM-dd HH:mm:ss' run timestamp, in ``pattern``."""
    ts = dt.datetime.strptime(run_ts, "%Y-%m-%d %H:%M:%S")
    return (ts - dt.timedelta(days=1)).strftime(_strftime(pattern))


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables under the shared root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/cardiomart-runs/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass
class RunContext:
    """Everything a warehouse job needs besides its input data.

    ``data_dir`` holds the clinic's source tables (one Parquet table per name);
    ``root`` holds this deployment's layers: ``ods``, ``dwd``, ``ads``, the
    ``serving`` database the marts are exported to, the ``source_db`` the
    source split writes to, and ``models``.

    With ``catalog`` set, every layer is instead a catalog database named
    ``<catalog>_<layer>`` whose tables live under ``root``. ``stores`` puts single
    layers elsewhere, for example ``{"serving": JdbcStore(...)}``.
    """

    spark: SparkSession
    data_dir: str
    root: str
    run_ts: str | None = DEFAULT_RUN_TS
    user: str = DEFAULT_USER
    catalog: str | None = None
    stores: dict[str, TableStore | CatalogStore | JdbcStore] = field(default_factory=dict)
    _ts: dt.datetime = field(init=False, repr=False)

    def __post_init__(self) -> None:
        if self.run_ts is None:
            tz = self.spark.conf.get("spark.sql.session.timeZone", "UTC")
            from zoneinfo import ZoneInfo

            self._ts = dt.datetime.now(ZoneInfo(tz)).replace(tzinfo=None, microsecond=0)
            self.run_ts = self._ts.strftime("%Y-%m-%d %H:%M:%S")
        else:
            self._ts = dt.datetime.strptime(self.run_ts, "%Y-%m-%d %H:%M:%S")
        ensure_checkpoint_dir(self.spark)

    @classmethod
    def fresh(cls, spark: SparkSession, data_dir: str, label: str, **kw) -> "RunContext":
        return cls(spark, data_dir, new_run_root(spark, label), **kw)

    def etl_date(self, pattern: str = WIDE_DATE_PATTERN) -> str:
        """The calendar day before the run, in the given pattern."""
        return (self._ts - dt.timedelta(days=1)).strftime(_strftime(pattern))

    @property
    def audit_time(self) -> str:
        return self._ts.strftime("%Y-%m-%d %H:%M:%S")

    def store(self, layer: str) -> TableStore | CatalogStore | JdbcStore:
        if layer in self.stores:
            return self.stores[layer]
        if self.catalog:
            return CatalogStore(self.spark, f"{self.catalog}_{layer}", f"{self.root}/{layer}")
        return TableStore(self.spark, f"{self.root}/{layer}")

    @property
    def ods(self) -> TableStore:
        return self.store("ods")

    @property
    def dwd(self) -> TableStore:
        return self.store("dwd")

    @property
    def ads(self) -> TableStore:
        return self.store("ads")

    @property
    def serving(self) -> TableStore:
        return self.store("serving")

    @property
    def source_db(self) -> TableStore:
        return self.store("source_db")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])
